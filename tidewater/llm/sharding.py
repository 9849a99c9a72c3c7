"""Dealing rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns several points on a ring, and a row belongs to the shard of the
first point clockwise from its key's hash. A shard takes rows only up to its
capacity; what is too much goes on clockwise to the next shard with room. So
shards end up exactly even, and a new shard moves few rows between old ones.

Rows are counted per arc of the ring. The flow of the surplus needs only these
counts, whose number is fixed, and says which ranks within an arc go where.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize

POINTS_PER_SHARD = 64
LANES = 32


def ring(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """Points of the ring in order, as (place, shard)."""
    place = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}:{p}".encode(), digest_size=8).digest(), "big", signed=True)
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def surplus_flow(counts: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, end rank, shard, first slot).

    All arcs first fill their own shard; then each surplus goes clockwise, one
    point farther a turn, until everything has found room.
    """
    left, done, used, out = list(counts), [0] * len(counts), [0] * len(capacity), []
    for turn in range(len(owners)):
        for arc, rest in enumerate(left):
            shard = owners[(arc + turn) % len(owners)]
            taken = min(rest, capacity[shard] - used[shard])
            if taken:
                out.append((arc, done[arc], done[arc] + taken, shard, used[shard]))
                used[shard] += taken
                done[arc] += taken
                left[arc] -= taken
        if not any(left):
            break
    return out


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within
    the shard). Shard sizes differ by one at most. Rows with equal or NULL keys
    start from the same point of the ring and spread from there once its shard
    is full. Columns named ``shard`` or ``slot`` are replaced. Pass narrow rows:
    they are written once and shuffled once.
    """
    places = [p for p, _ in ring(shards, points)]
    owners = [s for _, s in ring(shards, points)]

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        return hashes.map(lambda h: bisect_left(places, h) % len(places)).astype("int32")

    names = [c for c in rows.columns if c not in ("shard", "slot")]
    # A lane splits the rows of an arc, however many share one key, for numbering in parallel.
    dealt = materialize(
        rows.select(F.struct(*names).alias("row"), arc_of(F.xxhash64(key)).alias("arc"), F.monotonically_increasing_id().alias("at"))
        .withColumn("lane", F.pmod(F.xxhash64("at"), F.lit(LANES)).cast("int")),
        "ring",
    )
    lanes = dealt.groupBy("arc", "lane").count().orderBy("arc", "lane").toPandas()
    lanes["before"] = lanes.groupby("arc")["count"].cumsum() - lanes["count"]
    counts = [0] * len(owners)
    for arc, n in lanes.groupby("arc")["count"].sum().items():
        counts[arc] = int(n)
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    spark = rows.sparkSession
    starts = spark.createDataFrame(lanes[["arc", "lane", "before"]].values.tolist(), "arc int, lane int, before long")
    flow = spark.createDataFrame(surplus_flow(counts, owners, capacity), "arc int, first long, end long, shard int, slot_from long")
    ranked = (
        dealt.withColumn("n", F.row_number().over(Window.partitionBy("arc", "lane").orderBy("at")))
        .join(F.broadcast(starts), ["arc", "lane"]).withColumn("rank", F.col("before") + F.col("n") - 1)
    )
    return (
        ranked.join(F.broadcast(flow), "arc").where("rank >= first and rank < end")
        .select("row.*", "shard", (F.col("slot_from") + F.col("rank") - F.col("first")).alias("slot"))
    )
