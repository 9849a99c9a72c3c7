"""Groups of texts whose word n-gram sets have a high Jaccard similarity.

The join is exact: no pair of different sets at or above the threshold is
missed, and none below it is linked.

1. Every text becomes the sorted array of its distinct n-gram hashes. Texts
   with equal sets are linked to the smallest id and compared once per task.
2. Sets that reach the threshold share one of their rarest grams, and those are
   their keys. Sets that share a key are candidates.
3. Candidates that hang together are compared in tiles of bounded size, a pair
   of tiles per group, dealt out by size where a group needs several. Bit counts of
   hashed bitmaps bound the overlap of each pair from above, and pairs that pass are
   settled by intersecting the sorted arrays. A tile returns a spanning forest of its
   links, not every pair, so thousands of near copies give thousands of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, key_links
from tidewater.llm.rare_grams import rare_keys, shingle_sets
from tidewater.llm.words import mix, text_slices, words_of
from tidewater.operators.scratch import materialize

LEAST_BITMAP_BITS = 1024
TILE_BITMAP_BITS = 1 << 29
TILE_ELEMENTS = 2_000_000
TILE_ROWS = 4_096


def bitmap_bits(sizes: np.ndarray) -> int:
    """A power of two: about one bit for each element of the largest set, as
    fewer say little, but no more than a tile has room for."""
    wanted = 1 << int(sizes.max() - 1).bit_length()
    room = 1 << (TILE_BITMAP_BITS // len(sizes)).bit_length() - 1
    return max(LEAST_BITMAP_BITS, min(wanted, room))


def bitmap(elements: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the elements that fall on each of the bits."""
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                sets = shingle_sets(words_of(data, offsets, lower=True), n)
                ends = np.cumsum([0, *map(len, sets)])
                mixed = mix(np.concatenate(sets))
                high, low = (np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(m, dtype=np.uint64)])[ends]) for m in (mixed, mix(mixed)))
                columns = [part.column(0), pa.array(np.diff(ends)), pa.array(high.view(np.int64)), pa.array(low.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "high", "low"])

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                sets = [s.tobytes() for s in shingle_sets(words_of(data, offsets, lower=True), n)]
                yield part.set_column(1, "elements", pa.array(sets, pa.binary()))

    return run


def tile_links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between rows in ``left`` and rows in ``right`` that reach the
    threshold, as a spanning forest of them."""
    sizes = np.array([len(s) for s in sets])
    bits = bitmap_bits(sizes)
    maps = np.stack([bitmap(s, bits) for s in sets])
    group, links = np.arange(len(ids)), []
    right = right[np.argsort(sizes[right], kind="stable")]
    for row in left:
        size = sizes[row]
        low, high = np.searchsorted(sizes[right], [-(-size * percent // 100), size * 100 // percent + 1])
        near = right[low:high]
        near = near[group[near] != group[row]]
        apart = np.bitwise_count(maps[near] ^ maps[row]).sum(axis=1, dtype=np.int64)
        most = (size + sizes[near] - apart) // 2
        for other in near[100 * most >= percent * (size + sizes[near] - most)]:
            if group[row] == group[other]:
                continue
            common = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
            if 100 * common >= percent * (size + sizes[other] - common):
                group[group == group[other]] = group[row]
                links.append((int(ids[row]), int(ids[other])))
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["elements"].to_pylist()]
        tile, first, second = (table[c].to_numpy() for c in ("tile", "first", "second"))
        links = tile_links(ids, sets, np.flatnonzero(tile == first), np.flatnonzero((tile == second) | table["own"].to_numpy()), percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3, percent: int = 90) -> DataFrame:
    """Groups of near-identical texts, one row per row of ``docs``.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct word ``n``-grams, with A-Z lower-cased. Returns
    ``(id_col, n_shingles long, component_id)``: the size of the set and the
    smallest id reachable by links, the row's own included.

    A text with fewer than ``n`` words is one gram of all its words. A NULL,
    empty or blank text has no grams and links with nothing. Rows that share an
    id count as one document: what links with one of them links with all. A row
    without an id keeps its ``n_shingles`` and gets a NULL component. Other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(rows.mapInArrow(_signatures(n), "id long, n_shingles long, high long, low long"), "shingles")
    known = signed.where("id is not null and n_shingles > 0")
    copies = key_links(known.select("id", "high", "low"), "high", "low")
    texts, grams = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    keys = rare_keys(rows.where("id is not null"), texts, grams, n, percent)
    maybe = connected_components(key_links(materialize(keys, "keys"), "key"))
    links = copies.unionByName(_verified(rows, known, maybe, n, percent))
    groups = connected_components(links)
    return (
        signed.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def _verified(rows: DataFrame, known: DataFrame, maybe: DataFrame, n: int, percent: int) -> DataFrame:
    """Links among the candidates of each component, found in pairs of tiles."""
    sizes = known.groupBy("id").agg(F.max("n_shingles").alias("size"))
    sized = materialize(
        maybe.join(sizes, F.col("node") == F.col("id")).select("id", "component", "size", F.expr("int(ln(size) * 4)").alias("band")), "candidates"
    )
    # A component that fits one tile is one; of others, each size band is dealt out to as many as it needs.
    tiles_for = F.expr(f"int(greatest(ceil(count(*) / {TILE_ROWS}), ceil(sum(size) / {TILE_ELEMENTS})))")
    whole = sized.groupBy("component").agg(tiles_for.alias("whole"))
    bands = sized.groupBy("component", "band").agg(tiles_for.alias("tiles"))
    dealt = F.when(F.col("whole") == 1, 0).otherwise(F.expr("band * 1000000L + pmod(xxhash64(id), tiles)"))
    tiled = materialize(sized.join(whole, "component").join(bands, ["component", "band"]).select("id", "component", "size", dealt.alias("tile")), "tiles")
    spans = tiled.groupBy("component", "tile").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    first = spans.select("component", F.col("tile").alias("first"), F.col("low").alias("low_1"), F.col("high").alias("high_1"))
    # A tile is compared with itself along with its first partner, so its texts travel once less.
    partner = F.min(F.when(F.col("second") > F.col("first"), F.col("second"))).over(Window.partitionBy("component", "first"))
    pairs = (
        first.join(spans.withColumnRenamed("tile", "second"), "component")
        .where(f"first <= second and 100 * high_1 >= {percent} * low and 100 * high >= {percent} * low_1")
        .withColumn("partner", F.coalesce(partner, "first")).where("first < second or partner = first")
        .select("component", "first", "second", F.expr("second = partner").alias("own"), F.explode(F.array_distinct(F.array("first", "second"))).alias("tile"))
    )
    wanted = tiled.select("id", "component", "tile").join(pairs, ["component", "tile"])
    texts = rows.join(wanted, "id").select("id", "text", "component", "tile", "first", "second", "own")
    return (
        texts.mapInArrow(_sets(n), "id long, elements binary, component long, tile long, first long, second long, own boolean")
        .groupBy("component", "first", "second").applyInArrow(_compare(percent), "a long, b long")
    )
