"""Values carried forward along an ordered history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize


def carry_forward(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add as ``name`` the latest non-NULL ``value`` of the earlier rows of each group.

    Rows are ordered by the columns of ``order``, NULL first; NULL is a group like any
    other. A group may hold most of the rows: rows are dealt out in order, each range
    carries its own values forward, and a table with one row for each range and
    group passes the last values on to the ranges behind.
    """
    held = df.withColumn("_value", value).repartitionByRange(*group, *order)
    ranged = materialize(held.withColumn("_range", F.spark_partition_id()), "history")
    line = [F.col(c).asc_nulls_first() for c in order]
    last = F.last("_value", ignorenulls=True)
    near = last.over(Window.partitionBy("_range", *group).orderBy(*line).rowsBetween(Window.unboundedPreceding, -1))
    latest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order)))
    lasts = ranged.groupBy("_range", *group).agg(latest.alias("_value"))
    passed = lasts.withColumn("_passed", last.over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).drop("_value")
    own = ranged.withColumn("_near", near).alias("own")
    same = F.col("own._range") == F.col("passed._range")
    for c in group:
        same &= F.col(f"own.{c}").eqNullSafe(F.col(f"passed.{c}"))
    return own.join(passed.alias("passed"), same).select(*(f"own.{c}" for c in df.columns), F.coalesce("_near", "_passed").alias(name))
