"""Rows with a multiplicity: expanding them back into copies without
building one huge array per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1_000_000  # largest number of copies one generated row group holds


def expand(df: DataFrame, count: str, chunk: int | None = None) -> DataFrame:
    """Each row repeated ``count`` times (rows with a count of 0 disappear).

    Rows with at most ``chunk`` copies are expanded where they are. A row with
    more becomes one row per chunk of ``chunk`` copies first; those chunk rows
    are spread over tasks by a hash of their contents and number, so a very
    large group of copies is expanded by many tasks, deterministically.
    """
    chunk = CHUNK if chunk is None else chunk
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")

    def copies(frame: DataFrame, size: F.Column) -> DataFrame:
        return frame.select(*cols, F.explode(F.array_repeat(F.lit(True), size.cast("int"))).alias("_copy")).drop(
            "_copy"
        )

    small = copies(df.filter((n > 0) & (n <= chunk)), n)
    big = df.filter(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    big = big.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    big = copies(big, F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    return small.unionByName(big)
