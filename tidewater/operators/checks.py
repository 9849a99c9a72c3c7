"""Data-quality checks. Each returns the offending rows, so an empty result
means the rule holds.

Row rules that look at several columns of one table run in a single pass: the
broken rules of a row are collected into an array and exploded, instead of one
scan per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import lookup


def _explode_hits(df: DataFrame, hits: Sequence[Column], alias: str = "_hit") -> DataFrame:
    """One output row per non-NULL element of ``hits`` (structs describing a broken rule)."""
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.select("*", F.explode(arr).alias(alias))


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with row counts.

    All NULL keys form one group. The count is combined on the map side, so a
    hot key costs one partial count per task.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "row_count",
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL key values held by more than one row."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
    )
    return counts.filter(F.col("duplicate_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "duplicate_count",
    )


def untrimmed_values(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per row and column whose value starts or ends with a space."""
    hits = [
        F.when(
            F.col(c).startswith(" ") | F.col(c).endswith(" "),
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
        )
        for c in columns
    ]
    return _explode_hits(df, hits).select(
        F.lit(table_name).alias("table_name"), "_hit.column_name", "_hit.value"
    )


def below_minimum(df: DataFrame, column: str, low: int = 0) -> DataFrame:
    """Rows whose ``column`` is NULL or below ``low``; all columns kept."""
    return df.filter(F.col(column).isNull() | (F.col(column) < low))


def date_order_violations(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    table_name: str,
    row_ref: Column,
) -> DataFrame:
    """One row per row and rule ``name -> (earlier, later)`` with earlier > later.

    A comparison with a NULL date passes.
    """
    hits = [
        F.when(
            F.col(a) > F.col(b),
            F.struct(
                F.lit(name).alias("rule"),
                F.col(a).alias("earlier_date"),
                F.col(b).alias("later_date"),
            ),
        )
        for name, (a, b) in pairs.items()
    ]
    with_ref = df.withColumn("_ref", row_ref.cast("string"))
    return _explode_hits(with_ref, hits).select(
        F.lit(table_name).alias("table_name"),
        "_hit.rule",
        F.col("_ref").alias("row_ref"),
        "_hit.earlier_date",
        "_hit.later_date",
    )


def int_date_violations(df: DataFrame, columns: Sequence[str], low: int, high: int) -> DataFrame:
    """One row per row and integer date column that cannot be a ``yyyyMMdd`` date
    in ``[low, high]``: at most 0, not 8 characters long, or out of range.
    NULL passes; the value 0 is reported as NULL."""
    hits = []
    for c in columns:
        v = F.col(c)
        bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > high) | (v < low)
        hits.append(
            F.when(
                bad,
                F.struct(F.lit(c).alias("column_name"), F.nullif(v, F.lit(0)).cast("int").alias("value")),
            )
        )
    return _explode_hits(df, hits).select("_hit.column_name", "_hit.value")


def measure_violations(df: DataFrame, total: str, quantity: str, price: str) -> DataFrame:
    """Distinct (total, quantity, price) triples where total != quantity * price
    or any of them is NULL, zero or negative."""
    t, q, p = (F.col(total).cast("long"), F.col(quantity).cast("long"), F.col(price).cast("long"))
    bad = (
        t.isNull() | q.isNull() | p.isNull() | (t <= 0) | (q <= 0) | (p <= 0) | (t != q * p)
    )
    return df.filter(bad).select(total, quantity, price).distinct()


def out_of_range_dates(df: DataFrame, column: str, low: dt.date, high: dt.date) -> DataFrame:
    """Distinct non-NULL dates before ``low`` or after ``high``."""
    c = F.col(column)
    return df.filter((c < F.lit(low)) | (c > F.lit(high))).select(column).distinct()


def with_reference_flag(
    fact: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    flag: str = "_missing",
) -> DataFrame:
    """The fact with a boolean ``flag`` column: true when any
    ``(fact_key, dimension, dim_key)`` reference is NULL or absent from the
    dimension. Each dimension contributes its distinct keys only."""
    out, bad = fact, F.lit(False)
    for i, (fact_key, dim, dim_key) in enumerate(references):
        keys = dim.select(F.col(dim_key).alias(f"_ref{i}")).distinct()
        out = lookup(out, keys, F.col(fact_key), F.col(f"_ref{i}"))
        bad = bad | F.col(f"_ref{i}").isNull()
    return out.select(*fact.columns, bad.alias(flag))


def missing_references(
    fact: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Fact rows where any ``(fact_key, dimension, dim_key)`` reference is NULL
    or absent from the dimension. Fact columns are returned unchanged."""
    flagged = with_reference_flag(fact, references)
    return flagged.filter(F.col("_missing")).select(*fact.columns)


def gold_rule_conditions() -> dict[str, Column]:
    """The gold rules over the fact columns, each true when broken.

    ``null_key``: a surrogate key is NULL. ``measure``: sales differs from
    quantity times price or any of them is NULL, zero or negative.
    ``date_order``: the order date is later than the ship or due date.
    """
    s, q, p = (F.col("sales").cast("long"), F.col("quantity").cast("long"), F.col("price").cast("long"))
    measure_bad = s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)
    order_bad = (F.col("order_date") > F.col("ship_date")) | (F.col("order_date") > F.col("due_date"))
    return {
        "null_key": F.col("customer_key").isNull() | F.col("product_key").isNull(),
        "measure": measure_bad,
        "date_order": F.coalesce(order_bad, F.lit(False)),
    }


def gold_rule_violations(fact: DataFrame) -> DataFrame:
    """Fact rows breaking the gold rules, one row per row and rule."""
    hits = [F.when(cond, F.lit(name)) for name, cond in gold_rule_conditions().items()]
    return _explode_hits(fact, hits, "rule").select("rule", *fact.columns)


def over_length_values(df: DataFrame, limits: Mapping[str, int], table_name: str) -> DataFrame:
    """Distinct values longer than their column's declared length, with row counts."""
    hits = [
        F.when(
            F.length(F.col(c)) > n,
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )
        for c, n in limits.items()
    ]
    exploded = _explode_hits(df.select(*limits.keys()), hits)
    return exploded.groupBy(
        F.lit(table_name).alias("table_name"), "_hit.column_name", "_hit.value"
    ).agg(F.count(F.lit(1)).alias("row_count")).select(
        "table_name",
        "column_name",
        "value",
        F.length("value").alias("value_length"),
        "row_count",
    )


def distinct_value_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Row count of every distinct value (NULL included) of each column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("_p"))
        .groupBy(F.lit(table_name).alias("table_name"), "_p.column_name", "_p.value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
