"""Text counts against a plain version; outliers among made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidewater.llm.quality_rules import COUNTS, judge_texts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [part for part in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", part)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_and_outliers(spark):
    rng = random.Random(5)
    odd = [None, "", " ", "a\n", "\n\n", "a b c d e a b c d e", "x " * 3000]
    odd += ["".join(rng.choices(["a", "b", "é", "漢", " ", " ", "\n", "\t", "#", "|", "\x0b", "\x85"], k=rng.randint(0, 90))) for _ in range(400)]
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))) for _ in range(300)]
    broken = [re.sub(" ", "$$$ ", t) for t in prose[:30]]
    rows = [(i, t, "en", None if i % 3 else "s") for i, t in enumerate(odd)] + [(1000 + i, t, "fr", "s") for i, t in enumerate(prose)] + [(2000 + i, t, "fr", "s") for i, t in enumerate(broken)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    got = {r.doc_id: r for r in judge_texts(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        counts = plain_counts(text)
        assert [got[i][c] for c in COUNTS] == counts
        assert got[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    assert all(got[1000 + i].kept for i in range(300)) and not any(got[2000 + i].kept for i in range(30))
    assert judge_texts(docs.limit(0)).count() == 0
