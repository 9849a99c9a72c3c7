"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize

LANES = 64
LINKS_A_TASK = 250_000


def key_links(rows: DataFrame, *keys: str) -> DataFrame:
    """Links ``(a, b)`` that connect all ids of ``rows(id, *keys)`` with equal keys.

    The rows of a key first meet in lanes, where each is linked to the smallest
    id. The smallest ids of the lanes then meet and are linked to the smallest
    of all. So a key that a large part of the rows share is dealt out to many
    tasks, and a key of few rows mostly gives links to its smallest id.
    """
    lane = Window.partitionBy(*keys, F.pmod(F.xxhash64("id"), F.lit(LANES))).orderBy("id")
    near = rows.select("id", *keys, F.first("id").over(lane).alias("near"), F.lag(F.lit(True), 1, False).over(lane).alias("behind"))
    heads = near.where("not behind").select("id", F.min("id").over(Window.partitionBy(*keys)).alias("near"))
    return near.where("behind").select("id", "near").unionByName(heads).where("id <> near").toDF("a", "b")


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a``-``b`` with the smallest node of their component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, top = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (apart := top[a] != top[b]).any():
        a, b = top[a[apart]], top[b[apart]]
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while (again := top[top]).any() and not np.array_equal(again, top):
            top = again
    return nodes, nodes[top]


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task, as links from each node to its smallest one."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = star_forest(np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()]))
        a, b = a[a != b], b[a != b]
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``links(a long, b long)``.

    Returns ``(node, component)`` where ``component`` is the smallest node
    reachable by links. Links with a NULL end are ignored; a link from a node
    to itself gives a component of one.

    Each round renames the nodes by a one-to-one hash, reduces the links within
    each task to a forest (about ``LINKS_A_TASK`` links a task, so that few tasks
    are left as links disappear), moves every node to the smallest of itself and its
    neighbours, and keeps the links between different targets. The renaming
    makes the order of nodes random, so chains shrink by a constant factor a
    round whatever their ids are, and a node with very many neighbours
    disappears in its first round. Neighbours are combined by a map-side
    ``min``; nothing is gathered per node. Every round is written under the
    checkpoint directory, so a lost executor repeats one round only.
    """
    edges = materialize(links.where("a is not null and b is not null").select("a", "b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    edges = edges.where("a <> b")
    while left := edges.count():
        renamed = edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).coalesce(-(-left // LINKS_A_TASK))
        forest = materialize(renamed.mapInArrow(_combine, "a long, b long"), "forest")
        both = forest.select("a", "b").union(forest.select("b", "a"))
        moves = both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("from"), F.least("a", "to").alias("to"))
        labels = materialize(
            labels.select("node", F.xxhash64("at").alias("at"))
            .join(moves, F.col("at") == F.col("from"), "left")
            .select("node", F.coalesce("to", "at").alias("at")),
            "labels",
        )
        start, end = moves.toDF("a", "a_to"), moves.toDF("b", "b_to")
        edges = materialize(
            forest.join(start, "a").join(end, "b").where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")),
            "links",
        )
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
