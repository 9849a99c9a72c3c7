"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every id in ``links(a long, b long)``; a group is named by
    its smallest id.

    In each round every node merges into the smallest of itself and its neighbours, in
    an order that a one-to-one hash draws anew, so long chains shrink as fast as
    stars. Neighbours are combined by a map-side minimum, and each round is written
    once, so nothing is gathered for a node and a lost executor repeats one round.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = materialize(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id")), "nodes")
    while not edges.isEmpty():
        drawn = edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
        both = drawn.union(drawn.select("b", "a"))
        moves = materialize(both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")), "moves")
        nodes = materialize(
            nodes.select("id", F.xxhash64("at").alias("a")).join(moves, "a", "left").select("id", F.coalesce("to", "a").alias("at")), "nodes"
        )
        ends = drawn.join(moves.toDF("a", "a_to"), "a").join(moves.toDF("b", "b_to"), "b").where("a_to <> b_to")
        edges = materialize(ends.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    return nodes.join(nodes.groupBy("at").agg(F.min("id").alias("group_id")), "at").select("id", "group_id")
