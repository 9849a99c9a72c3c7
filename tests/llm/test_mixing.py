"""Domain rates on made-up texts whose domains are marked by single words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_to_targets


def test_expected_tokens_match_the_targets(spark):
    rng = random.Random(6)
    marks = {"prose": "meadow", "code": "return", "junk": "$$$"}
    rows = []
    for i in range(600):
        domain = rng.choices(list(marks), [6, 2, 2])[0]
        rows.append((i, " ".join(rng.choices("abcdefgh", k=rng.randint(5, 40)) + [marks[domain]]), domain, "x"))
    odd = [(1000, None, None, "x"), (1001, "", None, "x"), (1002, "a b " * 5000, None, "x"), (None, "a", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, truth string, rate string")
    labelled = docs.where("doc_id < 300").select("doc_id", F.col("truth").alias("domain"))
    targets = {"prose": 0.7, "code": 0.25, "junk": 0.05}
    mixed = mix_to_targets(docs, labelled, targets, max_repeats=3).collect()
    assert len(mixed) == len(rows) + len(odd) and all(r.rate >= 0 for r in mixed)
    assert {r.doc_id: r.tokens for r in mixed}[1000] == 0
    got = [sum(r.rate * r.tokens * r.shares[i] for r in mixed) for i in range(3)]
    assert all(abs(g / sum(got) - t) < 0.01 for g, t in zip(got, targets.values(), strict=True))


def test_no_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    assert mix_to_targets(docs, labelled, {"a": 0.5, "b": 0.5}).first().rate == 1.0
    assert mix_to_targets(docs.limit(0), labelled, {"a": 0.5, "b": 0.5}).count() == 0
