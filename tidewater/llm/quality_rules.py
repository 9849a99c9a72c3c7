"""Quality rules for texts: fixed limits, then robust outlier rejection.

The counts of every whole text become a vector of four rates. For each group of
language and source, the centre and covariance of the most typical three
quarters of the vectors are estimated (minimum covariance determinant). Texts
far from their group's centre by Mahalanobis distance are rejected.

The estimate is found by concentration steps over all rows: distances to the
present estimate are binned, and each bin's sums of values and products are
combined map-side. The bins up to three quarters of the rows give the next
estimate. So a step moves a few hundred rows per group, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import BLANK, gram_hashes, mix, segment_hashes, text_slices, words_of
from tidewater.operators.scratch import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5
STEPS = 3
LANES = 32
TYPICAL_SHARE = 0.75
# Makes the covariance of the typical share fit that of all rows of a normal distribution of four values.
CONSISTENCY = 1.486
# Standard deviations are taken to be at least this: smaller differences in a rate say nothing about quality.
LEAST_SPREAD = (0.06, 0.04, 0.35, 0.08)
MAX_DISTANCE = 30.0
_RATES = range(len(LEAST_SPREAD))
_PRODUCTS = list(combinations_with_replacement(_RATES, 2))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of each text, in the order of COUNTS."""
    words, texts = words_of(data, offsets), np.arange(len(offsets) - 1)
    n_words = np.diff(words.first)
    chars = _sums(~BLANK[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = _sums(_SYMBOL[data], offsets)

    breaks = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.union1d(breaks[:-1] + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    stops = np.minimum(breaks[np.searchsorted(breaks, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[filled], stops[filled]
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.unique(np.stack([text_of.astype(np.uint64), segment_hashes(data, starts, stops - starts)]), axis=1)[0].astype(np.int64)
    dup_lines = np.bincount(text_of, minlength=len(texts)) - np.bincount(lines, minlength=len(texts))

    text_of = np.repeat(texts, n_words)
    grams = gram_hashes(words.hashes, WINDOW)
    whole = np.flatnonzero(text_of[: len(grams)] == text_of[WINDOW - 1 :]) if len(grams) else np.zeros(0, np.int64)
    again = whole[_repeated(mix(grams[whole] + mix(text_of[whole].astype(np.uint64))))]
    inside = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(inside, again, 1)
    np.add.at(inside, again + WINDOW, -1)
    return [n_words, chars, symbols, dup_lines, _sums(np.cumsum(inside[:-1]) > 0, words.first)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            counts = [pa.array(c.astype(np.int64)) for c in text_counts(data, offsets)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *counts], [*part.schema.names[1:], *COUNTS])


def _rates() -> Column:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(
        F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
        F.log1p(F.col("n_dup_lines").cast("double")), F.sqrt(F.col("n_repeat_words") / words),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``rates`` to ``centre``."""
    off = [F.col("rates")[i] - F.col("centre")[i] for i in _RATES]
    return sum((off[i] * off[j] * F.col("inverse")[i * len(off) + j] for i in _RATES for j in _RATES), F.lit(0.0))


def _concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of the typical share of a group's bins."""
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    before = np.cumsum(n) - n
    share = np.clip((TYPICAL_SHARE * n.sum() - before) / n, 0, 1)
    total = (share * n).sum()
    centre = np.array([(share * bins[f"s{i}"]).sum() for i in _RATES]) / total
    spread = np.diag(np.square(LEAST_SPREAD))
    for i, j in _PRODUCTS:
        value = CONSISTENCY * ((share * bins[f"p{i}{j}"]).sum() / total - centre[i] * centre[j])
        spread[i, j] += value
        spread[j, i] = spread[i, j]
    return pd.DataFrame({"stratum": bins["stratum"].iloc[:1], "centre": [centre.tolist()], "inverse": [np.linalg.inv(spread).ravel().tolist()]})


def _with_typical(rows: DataFrame, typical: DataFrame, how: str) -> DataFrame:
    """``rows`` beside their group's estimate. Every lane has its own copy of the
    estimates, so the rows of a large group are dealt out to many tasks."""
    return rows.join(typical.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))), ["stratum", "lane"], how)


def typical_vectors(rows: DataFrame) -> DataFrame:
    """Robust ``(stratum, centre, inverse)`` of ``rows(stratum, lane, rates)``."""
    quartiles = [F.percentile_approx(F.col("rates")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _RATES]
    inverse = [1 / (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) + LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0) for i in _RATES for j in _RATES]
    model = rows.groupBy("stratum").agg(*quartiles).select("stratum", F.array(*(F.col(f"q{i}")[1] for i in _RATES)).alias("centre"), F.array(*inverse).alias("inverse"))
    sums = [F.sum(F.col("rates")[i]).alias(f"s{i}") for i in _RATES]
    products = [F.sum(F.col("rates")[i] * F.col("rates")[j]).alias(f"p{i}{j}") for i, j in _PRODUCTS]
    for _ in range(STEPS):
        binned = _with_typical(rows, model, "inner").withColumn("bin", (F.log1p(F.greatest(_distance(), F.lit(0.0))) * 32).cast("int"))
        bins = binned.groupBy("stratum", "bin").agg(F.count("*").alias("n"), *sums, *products)
        model = materialize(bins.groupBy("stratum").applyInPandas(_concentrate, "stratum string, centre array<double>, inverse array<double>"), "typical")
    return model


def judge_texts(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for every whole text, one row per row of ``docs``.

    Returns the columns ``keep``, the five counts of ``COUNTS``, ``base_failed``
    (fewer than 10 words, or over a fifth of the words in repeated five-word
    runs), ``distance`` (squared, from the group's typical vector) and ``kept``:
    neither failed nor farther than ``MAX_DISTANCE``. A NULL or empty text has
    no words and fails. NULL is a language or source like any other. Only texts
    that pass the fixed limits shape the estimates; a group without such has
    none and a NULL distance.
    """
    kept = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    rows = docs.select("text", *kept, F.to_json(F.struct(*groups)).alias("stratum"))
    schema = ", ".join(f"{n} {t}" for n, t in [*rows.dtypes[1:], *((c, "long") for c in COUNTS)])
    counted = materialize(
        rows.mapInArrow(_count, schema).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).withColumn("rates", _rates())
        .withColumn("lane", F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int")),
        "counts",
    )
    typical = typical_vectors(counted.where("not base_failed").select("stratum", "lane", "rates"))
    return (
        _with_typical(counted, typical, "left").withColumn("distance", _distance())
        .select(*(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)), *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))
    )
