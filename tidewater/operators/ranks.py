"""How many rows hold a smaller value, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize


def rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Each distinct ``value`` of ``df`` with the number of rows that hold a strictly
    smaller one, as ``(value, name)``. NULL is the smallest value.

    Distinct values are dealt out in order and summed up within each range; a
    table with one row for each range passes the sums on to the ranges behind.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(F.col(value).asc_nulls_first())
    ranged = materialize(counts.withColumn("_range", F.spark_partition_id()), "ranks")
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = ranged.groupBy("_range").agg(F.sum("_n").alias("_n"))
    passed = sums.select("_range", earlier(Window.orderBy("_range")).alias("_passed"))
    near = earlier(Window.partitionBy("_range").orderBy(F.col(value).asc_nulls_first()))
    return ranged.withColumn("_near", near).join(F.broadcast(passed), "_range").select(value, (F.col("_near") + F.col("_passed")).alias(name))
