"""Text quality by votes of the nearest labelled texts in a latent space.

A text is counted over hashed terms: its words, and their outlines (capitals,
digits and symbols at the edges, and whether a word repeats the one before).
A singular value decomposition of the labelled texts' weighted counts gives the
latent dimensions. Every text is projected there and compared with every
labelled text by blocked matrix products; the labels of the most similar ones
are averaged with weights that grow with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.words import mix, text_slices, words_of

WORD_TERMS = 1_024
OUTLINE_TERMS = 512
TERMS = WORD_TERMS + OUTLINE_TERMS
DIMENSIONS = 64
MAX_LABELLED = 4_000
NEIGHBOURS = 32
SHARPNESS = 8
SLICE_BYTES = 1 << 19

_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of the terms of each text, one row a text."""
    words = words_of(data, offsets)
    texts = len(offsets) - 1
    out = np.zeros((texts, TERMS), np.float32)
    if not len(words.hashes):
        return out
    kinds, last = _KIND[data], words.starts + words.lengths - 1
    edges = [kinds[np.maximum(last - back, words.starts)] for back in range(3)]
    again = np.zeros(len(last), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    outline = kinds[words.starts]
    for part in (*edges, again):
        outline = (outline << np.uint64(8)) | part
    text = np.repeat(np.arange(texts), np.diff(words.first)) * TERMS
    for term in ((words.hashes % WORD_TERMS).astype(np.int64), (mix(outline) % OUTLINE_TERMS).astype(np.int64) + WORD_TERMS):
        out += np.bincount(text + term, minlength=texts * TERMS).reshape(texts, TERMS)
    return np.log1p(out, out=out)


class LatentNeighbours(NamedTuple):
    """Projection to the latent space, the labelled vectors there, their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's neighbours. A
        text without words, or like no labelled one, gets the overall share."""
        near = _unit(counts @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(near, -k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(near, at, axis=1), 0).astype(np.float64) ** SHARPNESS
        total, prior = weights.sum(axis=1), self.labels.mean()
        return np.where(total > 1e-9, (weights * self.labels[at]).sum(axis=1) / np.maximum(total, 1e-9), prior)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(counts: np.ndarray, labels: np.ndarray) -> LatentNeighbours:
    """Latent space and neighbours from labelled texts' term counts."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
    values, vectors = np.linalg.eigh(weighted.T @ weighted)
    basis = vectors[:, np.argsort(values)[::-1][:DIMENSIONS]].astype(np.float32)
    projection = rarity[:, None] * basis
    return LatentNeighbours(projection, _unit(counts @ projection), labels.astype(np.float64))


def _packed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch, max_bytes=SLICE_BYTES):
            rows = term_counts(data, offsets)
            terms = pa.array([np.flatnonzero(r).astype(np.int32) for r in rows], pa.list_(pa.int32()))
            values = pa.array([r[r > 0] for r in rows], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column(0), terms, values], ["label", "terms", "counts"])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, key: str = "doc_id", label: str = "quality") -> LatentNeighbours | None:
    """Fit on at most ``max_labelled`` labelled texts, taken by a hash of their
    key so that the choice is even and repeatable. Rows without key or label are
    left out. Returns None when no text is labelled. The sample's term counts
    are gathered on the driver: some kilobytes for each of the labelled texts."""
    sample = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), key).limit(max_labelled)
    )
    rows = (
        docs.select(key, F.col("text").alias("text")).join(F.broadcast(sample), key).select("label", "text")
        .mapInArrow(_packed_counts, "label int, terms array<int>, counts array<float>").toArrow()
    )
    if not rows.num_rows:
        return None
    counts = np.zeros((rows.num_rows, TERMS), np.float32)
    at = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["terms"]).to_numpy())
    counts[at, rows["terms"].combine_chunks().flatten().to_numpy()] = rows["counts"].combine_chunks().flatten().to_numpy()
    return fit(counts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: LatentNeighbours | None, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability-like score of label 1 for each whole text in
    ``score_col`` (a column of that name is replaced). Only ``text`` is looked
    at. NULL, empty and blank texts get the share of label 1 among the labelled
    texts; without any labelled text every score is 0.5."""
    kept = docs.drop(score_col)
    if model is None:
        return kept.withColumn(score_col, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, max_bytes=SLICE_BYTES):
                scores = pa.array(shared.value.scores(term_counts(data, offsets)))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score_col])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(score_col, DoubleType())]))
