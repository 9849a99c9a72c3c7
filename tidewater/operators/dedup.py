"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one whole row per ``keys``: the one whose ``order_by`` values are largest.

    NULL ranks below every value. Remaining ties are broken on the other
    columns, so the chosen row is the same on every run.

    Implemented as a ``max`` over a struct rather than a window: the
    aggregation is combined on the map side before the shuffle, so a key that
    holds a large share of the rows sends one row per task, not all of them.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]).select(*df.columns)
