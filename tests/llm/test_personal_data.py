"""Identifier spans against the plain patterns, and learned contexts.

All identifiers and sentences here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidewater.llm.personal_data import find_identifiers, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_forms_equal_the_plain_patterns(spark):
    rng = random.Random(2)
    parts = [*"0123456789" * 3, *" -.@+_()é\n" * 2, "4111 1111 1111 1111", "4111111111111111", "a@b.c", "x.y@d-e.f.g", "10.0.0.1", "256.1.1.1", "+1 (415) 555-0100", "ü"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["", "7" * 30000, "a." * 20000, "1 2 " * 9000, "a@b" + ".c" * 20000, "0000.00255.1.1", "a@b.c_d@e.f"]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "place long, text string").repartition(4)
    for r in find_identifiers(rows).collect():
        assert [(s.kind, s.start, s.stop) for s in r.by_form] == plain_spans(r.text or "")


def test_contexts_find_identifiers_of_unknown_form(spark):
    seeds = [f"Please call: +1 (415) 555-01{i:02d} today" for i in range(12)]
    others = ["Please call: 030/5550123x now", "serial number 030/5550199x now", "nothing here"]
    rows = spark.createDataFrame([(t, "k") for t in seeds + others], "text string, kind string")
    got = {r.text: r for r in find_identifiers(rows).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, s.value) for s in got[others[0]].spans] == [("phone", "030/5550123x")] and not got[others[0]].by_form
    assert got[others[0]].clean == "Please call: [PHONE] now"
    assert got[seeds[0]].clean == "Please call: [PHONE] today"
    assert not got[others[1]].spans and got[others[2]].clean == "nothing here"


def test_numbers_written_in_groups(spark):
    seeds = [f"Please call: +1 (415) 555-01{i:02d} today" for i in range(40)]
    numbers = ["030 555 0123", "(415) 555 0123", "1234 5678 9012", "030-555 (01) 23"]
    texts = seeds + [f"Please call: {n} now" for n in numbers] + ["Please call: 030 555 0199 10.0.0.1 now"]
    got = {r.text: [(s.kind, s.value) for s in r.spans] for r in find_identifiers(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert [got[f"Please call: {n} now"] for n in numbers] == [[("phone", n)] for n in numbers]
    assert got[texts[-1]] == [("ip", "10.0.0.1"), ("phone", "030 555 0199")]


def test_one_word_in_front_or_behind_is_enough(spark):
    seeds = [f"firm{i} Tel: +1 (415) 555-01{i:02d} end{i}" for i in range(12)] + [f"a{i} b{i} +1 (415) 555-02{i:02d} (mobile)" for i in range(12)]
    others = ["someone Tel: 030/5550123x", "Tel: 030/5550124x", "030/5550125x (mobile)", "someone No: 030/5550126x"]
    got = {r.text: [(s.kind, s.value) for s in r.spans] for r in find_identifiers(spark.createDataFrame([(t,) for t in seeds + others], "text string")).collect()}
    assert [got[t] for t in others] == [[("phone", f"030/555012{i}x")] for i in (3, 4, 5)] + [[]]


def test_found_identifiers_teach_new_patterns(spark):
    """No number of known form stands behind "extension"; those found behind "Tel:" vouch for it."""
    seeds = [f"firm{i} Tel: +1 (415) 555-01{i:02d} end{i}" for i in range(60)]
    shared = [f"a{i} {cue} 030/555012{i}x b{i}" for i in range(6) for cue in ("Tel:", "extension")]
    others = ["someone extension 030/5550177x here", "someone number 030/5550178x here"]
    got = {r.text: [(s.kind, s.value) for s in r.spans] for r in find_identifiers(spark.createDataFrame([(t,) for t in seeds + shared + others], "text string")).collect()}
    assert all(got[t] == [("phone", t.split()[2])] for t in shared)
    assert [got[t] for t in others] == [[("phone", "030/5550177x")], []]


def test_many_identifiers_in_one_text(spark):
    """Spans and covered text stay right over all blocks and pages of a long text."""
    text = " ".join(f"é mail p{i}@example.org or +1 415 555 {i:04d} 10.0.0.{i % 300}," for i in range(3000))
    row = find_identifiers(spark.createDataFrame([(text,)], "text string")).withColumn("clean", redact(F.col("text"), F.col("spans"))).first()
    spans = plain_spans(text)
    assert [(s.kind, s.start, s.stop) for s in row.by_form] == spans and all(text[s.start : s.stop] == s.value for s in row.spans)
    clean, end = "", 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in spans):
        if start >= end:
            clean += text[end:start] + f"[{kind.upper()}]"
        end = max(end, stop)
    assert row.clean == clean + text[end:]


def test_no_rows(spark):
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "text", "by_form", "spans"]
