"""Vector groups against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import vector_groups
from tidewater.llm.vector_groups import similar_vector_groups


def every_pair(vectors, threshold=0.9):
    ids = sorted(vectors)
    unit = np.array([np.asarray(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    top = np.arange(len(ids))
    for _ in ids:
        top = np.array([min([top[i], *top[near[i]]]) for i in range(len(ids))])
    return {i: (int(near[k].sum()), ids[top[k]]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("cell_rows, tile_rows", [(5000, 4096), (30, 16)])
def test_equals_comparison_of_every_pair(spark, monkeypatch, cell_rows, tile_rows):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_groups, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 6))
    points = np.concatenate([base[rng.integers(0, 40, 200)] + rng.normal(size=(200, 6)) * 0.3, np.repeat(base[:2] * 7, 30, axis=0)])
    vectors = {i * 3: p.tolist() for i, p in enumerate(points)}
    odd = [(5000, None), (5001, [0.0] * 6), (5002, [1.0, None] + [0.0] * 4), (5003, [float("nan")] * 6), (5004, [float("inf")] * 6), (5005, [1.0]), (None, vectors[0])]
    short = {6000 + i: p.tolist() for i, p in enumerate(rng.normal(size=(60, 2)))} | {7000: [0.5, 0.1], 7001: [5.0, 1.0]}
    table = spark.createDataFrame([*vectors.items(), *short.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    got = [tuple(r) for r in similar_vector_groups(table).collect()]
    expected = [(i, n, c, i == c) for i, (n, c) in (every_pair(vectors) | every_pair(short)).items()] + [(i, 0, i, True) for i in range(5000, 5006)] + [(None, 0, None, False)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert similar_vector_groups(table.limit(0)).count() == 0
