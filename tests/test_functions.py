"""Column rules on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (
    decode,
    int_to_date,
    null_if_after,
    prefer,
    remove_chars,
    repair_amount,
    repair_price,
    split_key,
    standardize,
    strip_prefix,
    trim_spaces,
)
from tidewater.plans.silver import COUNTRY, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, CRM_GENDER


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_trim_removes_spaces_only(spark):
    assert _one(spark, [" Ann ", "\tAnn ", None], trim_spaces) == ["Ann", "\tAnn", None]


def test_marital_status_codes(spark):
    got = _one(spark, [" m", "S", "Married", "", None, "s "], lambda c: decode(c, MARITAL_STATUS))
    assert got == ["Married", "Single", "n/a", "n/a", "n/a", "Single"]


def test_gender_codes(spark):
    got = _one(spark, ["f ", "M", "Male", None], lambda c: decode(c, CRM_GENDER))
    assert got == ["Female", "Male", "n/a", "n/a"]


def test_product_line_codes(spark):
    got = _one(spark, ["R ", "S ", "t", "Z", None, "m"], lambda c: decode(c, PRODUCT_LINE))
    assert got == ["Road", "Other Sales", "Touring", "n/a", "n/a", "Mountain"]


def test_split_key(spark):
    df = spark.createDataFrame([("AC-HE-HL-U509-R",), ("AC-HE",), (" AC-HE-X1 ",), (None,)], "k string")
    cat, num = split_key(F.col("k"))
    got = [tuple(r) for r in df.select(cat, num).collect()]
    assert got == [("AC_HE", "HL-U509-R"), ("AC_HE", ""), ("AC_HE", "X1"), (None, None)]


def test_int_to_date(spark):
    values = [20101229, 0, 32154, None, 20101332, -1234567, 20240229, 20230229, 20231131, 99991231]
    got = _one(spark, values, int_to_date, "int")
    assert got == [
        dt.date(2010, 12, 29),
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 2, 29),
        None,
        None,
        dt.date(9999, 12, 31),
    ]


def test_strip_prefix(spark):
    got = _one(spark, ["NASCU01", "nasCU01", "CU01", " NASCU01", None], lambda c: strip_prefix(c, "NAS"))
    assert got == ["CU01", "CU01", "CU01", " NASCU01", None]


def test_null_if_after(spark):
    as_of = dt.date(2026, 1, 1)
    values = [dt.date(2026, 1, 2), as_of, dt.date(1910, 5, 5), None]
    got = _one(spark, values, lambda c: null_if_after(c, as_of), "date")
    assert got == [None, as_of, dt.date(1910, 5, 5), None]


def test_erp_gender(spark):
    got = _one(
        spark,
        [" f", "M", "  ", None, " Other", "female", ""],
        lambda c: standardize(c, ERP_GENDER, "n/a", trim_rest=False),
    )
    assert got == ["Female", "Male", "n/a", "n/a", " Other", "female", "n/a"]


def test_country(spark):
    got = _one(
        spark,
        ["us", "USA ", "DE", " ", None, " France ", " united states", "germany ", "Österreich"],
        lambda c: standardize(c, COUNTRY, "n/a", trim_rest=True),
    )
    assert got == [
        "United States",
        "United States",
        "Germany",
        "n/a",
        "n/a",
        "France",
        "United States",
        "Germany",
        "Österreich",
    ]


def test_remove_dashes(spark):
    assert _one(spark, ["CU-00-01", None], lambda c: remove_chars(c, "-")) == ["CU0001", None]


def test_source_precedence(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), ("n/a", "n/a"), ("n/a", None), ("n/a", "N/A"), ("n/a", "n/a ")], "p string, f string"
    )
    got = [r[0] for r in df.select(prefer("p", "f")).collect()]
    assert got == ["Male", "Female", "n/a", "n/a", "n/a", "n/a"]


# (sales, quantity, price) -> (repaired sales, repaired price); both read the input values
REPAIRS = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((49, 2, 25), (50, 25)),
    ((50, 2, None), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((50, 2, 0), (0, 25)),
    ((100, 2, -25), (50, 50)),
    ((-50, 2, -25), (50, -25)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((50, 0, None), (50, None)),
    ((50, None, 25), (50, 25)),
    ((None, 2, None), (None, None)),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    got = [tuple(r) for r in df.select(repair_amount("s", "q", "p"), repair_price("s", "q", "p")).collect()]
    assert got == [r[1] for r in REPAIRS]


def test_repairs_never_raise_on_extremes(spark):
    big = 2_147_483_647
    df = spark.createDataFrame([(big, big, big), (-big - 1, -1, None)], "s int, q int, p int")
    rows = df.select(repair_amount("s", "q", "p"), repair_price("s", "q", "p")).collect()
    assert rows[0][0] is None  # the product does not fit in an int
    assert rows[1][1] is None  # the quotient does not fit either


def test_conform_to_declared_schema(spark):
    from tidewater.plans.rules import conform
    from tidewater.sources.schemas import ERP_CUSTOMERS

    df = spark.createDataFrame(
        [("CU1", "2020-01-01"), ("CU2", "not a date"), ("X" * 51, "2020-01-01")], "cid string, bdate string"
    )
    split = conform(df, ERP_CUSTOMERS)
    rows = sorted((tuple(r) for r in split.rows.collect()), key=str)
    assert rows == [("CU1", dt.date(2020, 1, 1), None)]
    assert sorted(map(tuple, split.rejects.collect())) == [("CU2", "not a date"), ("X" * 51, "2020-01-01")]
    assert split.rows.columns == ["cid", "bdate", "gen"]
