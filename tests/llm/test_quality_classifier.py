"""Votes of labelled texts on made-up clean and broken texts."""

from __future__ import annotations

import random

from tidewater.llm.quality_classifier import score_quality, train


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 60))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 > 0), "s") for i in range(200)] + [(900, None, "s"), (901, "", "s"), (902, " \n", "s"), (None, "ab cd", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(100)] + [(None, 1, 0), (5000, None, 0)], "doc_id long, quality int, text int")
    model = train(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs.repartition(3), model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] > 0.5) == (i % 4 > 0) for i in range(100, 200))
    assert got[900] == got[901] == got[902] == 0.75


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert train(docs, none) is None
    assert [r.score for r in score_quality(docs, None).collect()] == [0.5]
