"""Landed-line parsing: typed rows rendered as CSV lines parse back exactly,
and bad lines are classified as a plain Python reading of the rules says."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from tidewater.sources import landing
from tidewater.sources.schemas import CUSTOMERS, SALES

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)
LANDED = dt.datetime(2026, 1, 6, 2, 0)


def _render(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _random_value(rnd: random.Random, field):
    if rnd.random() < 0.15:
        return None
    if field.dtype == "int":
        return rnd.choice([0, -1, 7, 2_147_483_647, -2_147_483_648, rnd.randint(-10**6, 10**6)])
    if field.dtype == "bigint":
        return rnd.choice([0, -5, 9_223_372_036_854_775_807, rnd.randint(-10**12, 10**12)])
    if field.dtype == "date":
        return dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randint(0, 9000))
    alphabet = "abcXYZ -_'\"é\t"
    n = rnd.randint(1, field.max_length)
    return "".join(rnd.choice(alphabet) for _ in range(n))


def test_good_rows_round_trip(spark):
    rnd = random.Random(21)
    name = "source_crm/sales_details_03_20260105.csv"
    header = ",".join(SALES.columns)
    rows = [tuple(_random_value(rnd, f) for f in SALES.fields) for _ in range(300)]
    lines = [(name, 1, header + "\r", LANDED)]
    for i, r in enumerate(rows):
        end = "\r" if i % 3 else ""
        lines.append((name, i + 2, ",".join(_render(v) for v in r) + end, LANDED))
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    got = landing.csv_ingest(df, SALES).orderBy("line_no").collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert [tuple(g[2:]) for g in got] == expected
    assert [g.line_no for g in got] == list(range(2, len(rows) + 2))


def _python_reason(text: str, spec) -> str | None:
    """The rules read literally: field count, then types, then lengths."""
    parts = text.split(",")
    if len(parts) != len(spec.fields):
        return "field_count"
    for v, f in zip(parts, spec.fields):
        if v == "":
            continue
        if f.dtype in ("int", "bigint"):
            bits = 31 if f.dtype == "int" else 63
            digits = v[1:] if v.startswith("-") else v
            if not digits.isascii() or not digits.isdigit() or not (-(2**bits) <= int(v) < 2**bits):
                return "type"
        if f.dtype == "date":
            try:
                ok = len(v) == 10 and v[4] == "-" and v[7] == "-" and dt.date.fromisoformat(v)
            except ValueError:
                ok = False
            if not ok:
                return "type"
    for v, f in zip(parts, spec.fields):
        if v != "" and f.max_length is not None and len(v) > f.max_length:
            return "length"
    return None


def test_bad_lines_match_plain_reading(spark):
    name = "source_crm/cust_info_01_20260107.csv"
    # made-up customer lines, several deliberately broken
    texts = [
        "1,CU1,Ann,Lee,M,F,2026-01-03",
        "2,CU2,Bob,Ray,S,M,2026-02-30",
        "n/a,CU3,Cy,Ho,M,M,2026-01-03",
        "4,CU4,Di,Xu,M,M,2026-01-03,EXTRA",
        "5,CU5,Ed",
        "6,CU0000000000000000,Ed,Ko,M,M,2026-01-01",
        "7,CU7,\"Q\",Ng,M,M,",
        "+8,CU8,Al,Bo,M,M,2026-01-01",
        "9223372036854775808,CU9,Al,Bo,M,M,2026-01-01",
        "10,CU10,Al,Bo,M,M,2026-1-01",
        "11,CU11, Al ,Bo,Married,M,2026-01-01",
        " ",
        "12,CU12,Abcdefghijklmnopqrstuvwxyz,Bo,M,M,2026-01-01",
        "",
    ]
    lines = [(name, 1, ",".join(CUSTOMERS.columns), LANDED)]
    lines += [(name, i + 2, t + ("\r" if i % 2 else ""), LANDED) for i, t in enumerate(texts)]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    got = {r.line_no: r.reason for r in landing.csv_rejects(df).collect()}
    expected = {}
    for i, t in enumerate(texts):
        if t == "":
            continue
        reason = _python_reason(t, CUSTOMERS)
        if reason:
            expected[i + 2] = reason
    assert got == expected
    good = {r.line_no for r in landing.csv_ingest(df, CUSTOMERS).collect()}
    assert good == {i + 2 for i, t in enumerate(texts) if t and (i + 2) not in expected}
