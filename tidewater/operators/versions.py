"""Validity intervals of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.copies import expand


def close_intervals(
    df: DataFrame,
    group: Column,
    start: str,
    tie_break: Sequence[str],
    end: str,
) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start``.

    Versions of one ``group`` are ordered by ``start`` (NULL first) and then by
    ``tie_break`` (NULL first, remaining columns after that); the last version
    gets a NULL end. Versions that share a start date end the day before it.

    The next start is found without a window over the rows themselves: rows
    are first collapsed to distinct rows with a multiplicity, the last row of
    each (group, start) pair is found by a map-side-combined ``max``, and the
    window runs over distinct (group, start) pairs only, whose number per group
    is bounded by the number of distinct dates. A group holding a large share
    of all rows therefore never lands in one task, and copies are expanded
    back in chunks.
    """
    cols = [c for c in df.columns if c != end]
    rest = [c for c in cols if c != start and c not in tie_break]
    g = df.select(*cols).withColumn("_g", group)

    distinct_rows = g.groupBy(*cols, "_g").agg(F.count(F.lit(1)).alias("_m"))
    row_struct = F.struct(*[F.col(c) for c in list(tie_break) + rest])

    last_of_start = distinct_rows.groupBy("_g", start).agg(F.max(row_struct).alias("_last"))
    by_start = Window.partitionBy("_g").orderBy(F.col(start).asc_nulls_first())
    last_of_start = last_of_start.withColumn("_next", F.lead(start).over(by_start))

    joined = _join_on_group_start(distinct_rows, last_of_start, start)

    # every copy ends the day before its own start, except one copy of the
    # last row of each (group, start), which ends before the next start
    is_last = row_struct.eqNullSafe(F.col("_last"))
    own = joined.select(
        *cols,
        F.date_sub(F.col(start), 1).alias(end),
        (F.col("_m") - F.when(is_last, 1).otherwise(0)).alias("_n"),
    )
    last = joined.filter(is_last).select(*cols, F.date_sub(F.col("_next"), 1).alias(end))
    out = expand(own, "_n").unionByName(last)
    order = df.columns if end in df.columns else [*cols, end]
    return out.select(*order)


def _join_on_group_start(rows: DataFrame, lasts: DataFrame, start: str) -> DataFrame:
    right = lasts.select(
        F.col("_g").alias("_rg"), F.col(start).alias("_rs"), "_last", "_next"
    )
    cond = rows["_g"].eqNullSafe(right["_rg"]) & rows[start].eqNullSafe(right["_rs"])
    return rows.join(right, cond, "inner")
