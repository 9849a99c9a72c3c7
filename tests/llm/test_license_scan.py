"""Licence scan against plain searches. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm.license_scan import NOTICES, PHRASES, Automaton, Match, chain, find_licenses


def occurs(part, whole):
    return [i for i in range(len(whole) - len(part) + 1) if whole[i : i + len(part)] == part]


def test_automaton_knows_the_longest_stretch():
    rng = random.Random(1)
    for _ in range(300):
        known = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(rng.randint(1, 4))]
        text = [rng.randrange(4) for _ in range(30)]
        automaton = Automaton(known)
        for end, (state, length) in enumerate(automaton.stream(text), 1):
            assert length == max(k for k in range(end + 1) if not k or any(occurs(text[end - k : end], s) for s in known))
            if length:
                places = [(n, i + length) for n, s in enumerate(known) for i in occurs(text[end - length : end], s)]
                assert sorted(automaton.places[state]) == sorted(places)


def test_chains_keep_order_and_count_words_once():
    assert chain([], 5) == []
    assert chain([Match(0, 4, 0), Match(6, 5, 5)], 5) == [(0, 11, 9)]
    assert chain([Match(0, 4, 5), Match(6, 5, 0)], 5) == [(0, 4, 4), (6, 11, 5)]
    assert chain([Match(0, 4, 0), Match(10, 5, 5)], 5) == [(0, 4, 4), (10, 15, 5)]
    assert chain([Match(0, 6, 0), Match(4, 6, 4)], 5) == [(0, 10, 10)]
    assert chain([Match(0, 6, 0), Match(100, 6, 0), Match(8, 4, 7)], 5) == [(0, 12, 10), (100, 106, 6)]


def phrases_by_hand(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(label, i, len(p.split())) for label, own in PHRASES.items() for p in own for i in occurs(p.split(), words)]
    return len(words), sorted(found, key=lambda f: (f[1], f[0]))


def test_phrases_of_whole_texts(spark):
    rng = random.Random(2)
    parts = ["the MIT", "License", "license,", "Apache\nLicense", "cc", "by", "CC-BY", "GNU General", "general public license", "gnu", "été", "under the", "K", "İ", "_", "x"]
    texts = [rng.choice([" ", "-", ""]).join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    texts += [None, "", " \n", "mit license " * 20000, *texts[:3]]
    docs = spark.createDataFrame([(i if i % 90 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, notices long")
    rows = {r.doc_id: r for r in find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        if i % 90:
            assert (rows[i].n_words, [tuple(p) for p in rows[i].phrases]) == phrases_by_hand(text)


def test_changed_notices_are_found(spark):
    """Every notice is found with a word changed, put in and left out, and not in the shuffled words of a long one."""
    rng, texts, expected = random.Random(3), [], []
    for label, own in NOTICES.items():
        for notice in own:
            words = notice.split()
            if len(words) > 12:
                words[7] = "gizmo"
                words[-5:-5] = ["so", "to", "speak"]
            texts.append(" ".join(["Some", "words", "before.", *words, "And", "after."]))
            expected.append(label)
            if len(words) > 12:
                texts.append(" ".join(rng.sample(notice.split(), len(notice.split()))))
                expected.append(None)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_licenses(docs).collect():
        labels = {n.label for n in row.notices}
        assert expected[row.doc_id] in labels if expected[row.doc_id] else not labels
        assert all(3 <= n.start <= 6 and 0.6 <= n.share <= 1 for n in row.notices)


def test_short_phrases_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_licenses(docs).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_licenses(docs, phrases={"mit": ["mit"]})
