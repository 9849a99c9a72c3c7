"""Near-copy groups against a comparison of every pair."""

from __future__ import annotations

import random
import re
import string

import pytest

from tidewater.llm import jaccard_join, rare_grams
from tidewater.llm.jaccard_join import similar_text_groups


def grams(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def every_pair(rows, n=3, percent=90):
    sets = [(i, grams(t, n)) for i, t in rows]
    at = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((at[i], at[j]))
                at = {k: low if v == high else v for k, v in at.items()}
    return {i: (len(s), at[i]) for i, s in sets}


def made_up_texts(seed=5):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(string.ascii_letters) for _ in range(rng.randint(1, 4)))
    texts = [None, "", " \t\n", "one", "One", "two words", "two  WORDS", "x " * 5000, "é" * 3000 + " ü b c"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 9, 12, 30, 31, 90, 400]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("tile_rows", "n", "percent"), [(4096, 3, 90), (3, 3, 90), (4096, 5, 80)])
def test_equals_comparison_of_every_pair(spark, monkeypatch, tile_rows, n, percent):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", tile_rows)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, component string, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs.repartition(3), n=n, percent=percent).collect()}
    assert got == every_pair(rows, n, percent)


@pytest.mark.parametrize(("n", "percent", "least", "grams_a_task"), [(1, 80, 2, 500), (1, 80, 10**6, 500), (3, 90, 3, 10**6), (2, 50, 5, 70)])
def test_similar_texts_share_a_key(spark, monkeypatch, n, percent, least, grams_a_task):
    """However the grams are dealt out, and however many of them count as frequent."""
    monkeypatch.setattr(rare_grams, "LEAST_FREQUENT", least)
    monkeypatch.setattr(rare_grams, "FREQUENT_SHARE", 0)
    monkeypatch.setattr(rare_grams, "GRAMS_A_TASK", grams_a_task)
    rng, rows = random.Random(percent), []
    for size in [1, 2, 5, 9, 10, 19, 37, 100, 450]:
        for _ in range(6):
            words = [str(rng.randrange(5 * size)) for _ in range(size)]
            rows += [(len(rows) + i, " ".join(words[i * (size // 12) :])) for i in range(3)]
    sets = {i: frozenset(grams(t, n)) for i, t in rows}
    keys = {}
    docs = spark.createDataFrame(rows, "id long, text string")
    for row in rare_grams.rare_keys(docs, len(rows), sum(map(len, sets.values())), n, percent).collect():
        keys.setdefault(sets[row.id], set()).add(row.key)
    close = [(a, b) for a in set(sets.values()) for b in set(sets.values()) if a != b and 100 * len(a & b) >= percent * len(a | b)]
    assert len(close) > 10
    assert all(keys.get(a, set()) & keys.get(b, set()) for a, b in close)


def test_odd_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (2, "a b c d"), (2, "e f g h"), (3, "e f g h"), (1, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_text_groups(docs).collect()), key=str)
    assert got == [(1, 0, 1), (2, 2, 2), (2, 2, 2), (3, 2, 2), (None, 2, None)]
    assert similar_text_groups(docs.limit(0)).count() == 0


def test_equal_text_without_id_comes_first(spark):
    words = [f"word{i}" for i in range(200)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(None, text), (5, text), (7, near)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in similar_text_groups(docs).collect()} == {None: None, 5: 5, 7: 5}
