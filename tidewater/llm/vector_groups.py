"""Groups of vectors whose cosine is at or above a threshold.

Spherical k-means centres, fitted on a bounded sample, cut the sphere into
cells. Every vector lives in the cell of its nearest centre and also visits
each higher-numbered cell that could hold a partner: with u the direction from
its own centre to the other one, a partner there needs x . u >= -sin(angle of
the threshold). So every pair above the threshold meets in exactly one cell, and
none is missed. Cells are compared in tiles of bounded size by blocked matrix
products. Equal vectors are compared once, with their number as a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, star_forest
from tidewater.operators.scratch import materialize

SAMPLE = 20_000
CELL_ROWS = 5_000
MAX_CELLS = 1_024
TILE_ROWS = 4_096
BLOCK_ROWS = 256


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors (fewer if some empty)."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres = _unit(sums[filled])
    return np.unique(centres, axis=0)


def visits(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and for each cell whether the vector visits it."""
    near = vectors @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centres[home][:, None, :] - centres[None, :, :], axis=2)
    reach = near - near[np.arange(len(near)), home][:, None] >= -(math.sqrt(1 - threshold**2) + 1e-9) * apart
    return home, reach & (np.arange(len(centres)) > home[:, None])


def _settle(centres: dict[int, np.ndarray], threshold: float):
    """Home and visited cells of vectors; a length without centres is one cell."""

    def settled(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
        vectors = part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1)
        home, visited = visits(_unit(vectors), centres.get(size, np.eye(1, size)), threshold)
        row, cell = np.nonzero(visited)
        rows = np.concatenate([np.arange(len(home)), row])
        taken = part.take(pa.array(rows))
        cells = pa.array(np.concatenate([home, cell]).astype(np.int32))
        return pa.RecordBatch.from_arrays([*taken.columns, cells, pa.array(np.arange(len(rows)) < len(home))], [*part.schema.names, "cell", "lives"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                for first in range(0, len(places), BLOCK_ROWS):
                    yield settled(batch.take(pa.array(places[first : first + BLOCK_ROWS])), int(size))

    return run


def _centres_by_length(sample: pa.Table, number: int) -> dict[int, np.ndarray]:
    """Centres for each length of vector, as many as its part of all ``number`` vectors needs."""
    sizes, centres = sample["size"].to_numpy(), {}
    for size, count in zip(*np.unique(sizes, return_counts=True), strict=True):
        same = sample["embedding"].combine_chunks().take(pa.array(np.flatnonzero(sizes == size)))
        cells = min(MAX_CELLS, -(-number * int(count) // (len(sample) * CELL_ROWS)))
        centres[int(size)] = fit_centres(_unit(same.flatten().to_numpy().reshape(count, -1)), cells)
    return centres


def _compare(threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        ids, copies, block, first, second = (tile[c].to_numpy() for c in ("id", "copies", "block", "first", "second"))
        vectors = _unit(tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        links, a, b = np.zeros(len(ids), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(left), BLOCK_ROWS):
            rows = left[at : at + BLOCK_ROWS]
            x, y = np.nonzero(vectors[rows] @ vectors[right].T >= threshold)
            x, y = rows[x], right[y]
            apart = x < y if first[0] == second[0] else x != y
            x, y = x[apart], y[apart]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            a, b = star_forest(np.concatenate([a, ids[x]]), np.concatenate([b, ids[y]]))
        some = np.flatnonzero(links)
        none = np.full(len(some), None)
        return pa.table({
            "id": pa.array(np.concatenate([ids[some], a])),
            "other": pa.array([*none, *b.tolist()], pa.int64()),
            "links": pa.array(np.concatenate([links[some], np.zeros(len(a), np.int64)])),
        })

    return run


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Links and groups of vectors by cosine in double precision.

    Returns ``(id_col, n_links, component_id, kept)`` per row: how many other
    rows are linked directly, the smallest id reachable by links, and whether
    that is the row's own. A vector that is NULL, zero, or has a NULL or non-
    finite component links with nothing; vectors of different lengths don't link. A
    row without an id has a NULL component and isn't kept; rows with one id are one
    point of the graph. Other columns are ignored.
    """
    rows = materialize(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
        .withColumn("usable", _usable(F.col("embedding"))).withColumn("size", F.size("embedding"))
        .withColumn("high", F.xxhash64("embedding")).withColumn("low", F.xxhash64(F.lit(1), "embedding")),
        "vectors",
    )
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    points = materialize(
        rows.where("usable and id is not null").groupBy("high", "low")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"), F.any_value("size").alias("size")),
        "points",
    )
    number = points.count()
    if not number:
        return alone
    centres = _centres_by_length(points.orderBy("high").limit(SAMPLE).select("embedding", "size").toArrow(), number)
    settled = materialize(points.select("id", "copies", "embedding", "size").mapInArrow(_settle(centres, threshold), "id long, copies long, embedding array<double>, size int, cell int, lives boolean"), "cells")

    # Residents and visitors of a cell are dealt out to blocks; each block of residents meets itself and all later blocks.
    blocks = F.expr(f"int(ceil(count_if(lives) / {TILE_ROWS}))"), F.expr(f"int(ceil(count_if(not lives) / {TILE_ROWS}))")
    counts = settled.groupBy("size", "cell").agg(blocks[0].alias("homes"), blocks[1].alias("guests")).where("homes > 0")
    own = F.expr("if(lives, pmod(xxhash64(id), homes), homes + pmod(xxhash64(id), greatest(guests, 1)))").cast("int")
    tiles = (
        settled.join(F.broadcast(counts), ["size", "cell"]).withColumn("block", own)
        .withColumn("with", F.explode(F.expr("sequence(0, homes + guests - 1)")))
        .withColumn("first", F.least("block", "with")).withColumn("second", F.greatest("block", "with")).where("first < homes")
        .select("id", "copies", "embedding", "size", "cell", "block", "first", "second")
    )
    found = materialize(tiles.groupBy("size", "cell", "first", "second").applyInArrow(_compare(threshold), "id long, other long, links long"), "pairs")
    groups = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = (
        points.select("high", "low", "copies", F.col("id").alias("point"))
        .join(found.groupBy(F.col("id").alias("point")).agg(F.sum("links").alias("links")), "point", "left")
        .join(groups, F.col("point") == F.col("node"), "left")
        .select("high", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "point").alias("component"), F.lit(True).alias("usable"))
    )
    own_component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(linked, ["high", "low", "usable"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        own_component.alias("component_id"), F.coalesce(own_component == F.col("id"), F.lit(False)).alias("kept"),
    )
