"""Values carried along a history, against a walk through the sorted rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.history import carry_forward


@pytest.mark.parametrize("hot", [0.0, 0.9])
def test_equals_a_walk_through_the_sorted_rows(spark, hot):
    rng = random.Random(7)
    rows = [
        (i, None if rng.random() < 0.1 else "hot" if rng.random() < hot else rng.choice("abc"), None if rng.random() < 0.2 else rng.randint(0, 400), None if rng.random() < 0.7 else i)
        for i in range(3000)
    ]
    expected, last = {}, {}
    for i, group, at, value in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        expected[i] = last.get(group)
        last[group] = value if value is not None else last.get(group)
    df = spark.createDataFrame(rows, "id long, team string, at long, amount long").repartition(4)
    got = carry_forward(df, ["team"], ["at", "id"], F.col("amount"), "before").collect()
    assert len(got) == len(rows)
    assert {r.id: r.before for r in got} == expected
