"""Periodic runs against a comparison of every word with the one a period before."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm.periodic_runs import find_runs, lyndon_groups, runs_of


def runs_by_hand(words, exponent=4, least=6):
    """Every stretch that agrees with itself one period on, shortest periods first."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Invented letters with some repeated stretches, repeats of repeats included."""
    words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 8))]
    for _ in range(rng.randint(0, 4)):
        at = rng.randint(0, len(words))
        words[at:at] = words[at - rng.randint(0, 5) : at] * rng.randint(1, 6)
        words += [rng.choice("abcde") for _ in range(rng.randint(0, 4))]
    return words[:300]


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        raw = made_up_words(rng)
        symbols = np.unique(raw, return_inverse=True)[1].tolist() if raw else []
        lengths, groups = lyndon_groups(symbols)
        roots = {}
        for i, length in enumerate(lengths):
            nearest = next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols))
            assert length == nearest - i
            roots.setdefault(groups[i], set()).add(tuple(symbols[i : i + length]))
        assert all(len(r) == 1 for r in roots.values())
        assert len(set().union(*roots.values())) == len(roots)


@pytest.mark.parametrize(("exponent", "least"), [(2, 2), (3, 1), (4, 6)])
def test_runs_of_sequences(exponent, least):
    rng = random.Random(2)
    for _ in range(500):
        words = made_up_words(rng)
        assert runs_of(np.array(words, dtype="U1"), exponent, least) == runs_by_hand(words, exponent, least)


def collapsed_by_hand(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize(("exponent", "least"), [(2, 4), (4, 6)])
def test_whole_texts(spark, exponent, least):
    rng = random.Random(3)
    texts = [" \n".join(made_up_words(rng)) for _ in range(400)]
    texts += [None, "", " \t\n", "é " * 9, "x", "a b c d e f g " * 3000 + "end", " ".join(map(str, range(20000))), *texts[:5]]
    rows = [(i if i % 50 else None, text, "kept out") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = find_runs(docs, exponent=exponent, least=least).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    for doc_id, text, _ in rows:
        if doc_id is None:
            continue
        words, row = (text or "").split(), by_id[doc_id]
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        if len(words) < 1000:
            assert runs == runs_by_hand(words, exponent, least)
        assert row.collapsed == collapsed_by_hand(words, runs)
    assert [tuple(r) for r in by_id[405].runs] == [(0, 21000, 7)]


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
