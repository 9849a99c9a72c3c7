"""Left lookups that stay balanced when keys are NULL or skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_BUCKETS = 1_000


def lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, spread_by: Sequence[str] = ()) -> DataFrame:
    """Left outer join of ``left`` to ``right`` on ``left_key = right_key``.

    Every left row is kept, repeated once per matching right row, with all right
    columns added, so callers select the lookup columns they need first.

    It is one plain join. Spark broadcasts the lookup side if its bytes allow
    and shuffles both sides otherwise, splitting partitions that a hot key makes
    too large (``spark.sql.adaptive.skewJoin.enabled``, on by default). Rows
    with a NULL key match nothing, but a shuffle would send them all to one
    task: a second key, a hash of the row's values for them and 0 for all
    others, spreads them. The hash covers the columns ``spread_by``, or all of
    ``left`` by default. Name a few that differ among such rows if the caller
    doesn't need all columns, since the scan must read what is hashed.
    """
    values = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or left.columns]), F.lit(NULL_BUCKETS)).cast("int")
    keyed = left.withColumn("_lk", left_key).withColumn("_spread", F.when(F.col("_lk").isNull(), values).otherwise(F.lit(0)))
    known = right.withColumn("_rk", right_key).withColumn("_home", F.lit(0))
    return keyed.join(known, (F.col("_lk") == F.col("_rk")) & (F.col("_spread") == F.col("_home")), "left").drop("_lk", "_rk", "_spread", "_home")
