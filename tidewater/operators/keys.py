"""Dense surrogate keys 1..N in a global sort order, without a single-task sort.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead:

1. identical rows are collapsed into one row with a multiplicity (combined on
   the map side, so a large group of copies costs one row per task);
2. the distinct rows are range-partitioned on the sort order (Spark samples
   the keys to pick balanced boundaries), sorted inside each partition and
   given their position there; this is written once under the checkpoint
   directory, which fixes every value even if tasks are retried later;
3. per partition, a running sum of multiplicities gives each distinct row its
   first key; partition offsets come from a table with one row per
   partition, small enough to broadcast by construction;
4. each distinct row is expanded back into its copies with consecutive keys,
   in chunks of ``CHUNK`` keys so that no task builds a huge array, and
   chunks of a large copy group are spread over tasks by a hash of their
   position, which is deterministic.

Every step is deterministic, so a recomputed task reproduces the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.scratch import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
CHUNK = 1_000_000  # keys expanded per output row group of one distinct row


@dataclass
class Keyed:
    """A DataFrame with a dense key, and its exact row count."""

    df: DataFrame
    rows: int


def add_dense_key(df: DataFrame, name: str, order: Sequence[Column], label: str = "dense-key") -> Keyed:
    """Number the rows of ``df`` 1..N in ``order`` into a new ``bigint`` column.

    Rows left tied by ``order`` are ordered by all their columns; rows that
    are still tied are identical and get consecutive keys.
    """
    spark = df.sparkSession
    cols = df.columns
    full = list(order) + [F.col(c).asc_nulls_first() for c in cols]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    ranged = distinct.repartitionByRange(*full).sortWithinPartitions(*full)
    part = F.spark_partition_id().cast("long")
    placed = ranged.withColumn("_part", part).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(part, _POSITION_BITS)
    )
    stored = materialize(placed, label)

    # one row per partition: bounded by the partition count
    sizes = sorted(
        (r["_part"], r["n"], r["big"])
        for r in stored.groupBy("_part").agg(F.sum("_m").alias("n"), F.max("_m").alias("big")).collect()
    )
    offsets, total, largest = [], 0, 0
    for part_id, n, big in sizes:
        offsets.append((part_id, total))
        total += n
        largest = max(largest, big)
    schema = T.StructType(
        [T.StructField("_part", T.LongType(), False), T.StructField("_offset", T.LongType(), False)]
    )
    offset_df = spark.createDataFrame(offsets, schema)

    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    starts = (
        stored.withColumn("_before", F.sum("_m").over(within) - F.col("_m"))
        .join(F.broadcast(offset_df), "_part")
        .withColumn("_first", F.col("_offset") + F.col("_before") + 1)
    )
    if largest <= 1:
        keyed = starts.select(F.col("_first").alias(name), *cols)
        return Keyed(keyed, total)

    chunks = starts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_m") - 1) / F.lit(CHUNK)).cast("long")))
    )
    if largest > CHUNK:
        chunks = chunks.repartition(F.xxhash64("_first", "_chunk"))
    lo = F.col("_first") + F.col("_chunk") * CHUNK
    hi = F.least(F.col("_first") + F.col("_m"), lo + CHUNK) - 1
    keyed = chunks.select(F.explode(F.sequence(lo, hi)).alias(name), *cols)
    return Keyed(keyed, total)
