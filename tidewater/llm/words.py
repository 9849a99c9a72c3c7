"""Words of whole texts as numpy arrays, for operators that run inside tasks.

A word is a longest run of bytes other than the ASCII blanks (space and
0x09-0x0D), which in UTF-8 is the same as a run of such characters. Texts are
taken from Arrow batches in slices of bounded size, and words are represented
by 64-bit hashes, so no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C13)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of several texts: their hashes, first bytes and byte counts in
    ``data``, and for text ``i`` the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``max_bytes`` of text each (a longer text
    alone), with their text bytes and offsets. A null text has no bytes."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each non-empty, non-overlapping, ascending stretch of bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    place = np.arange(total) - np.repeat(firsts, lengths)
    if total != len(data):
        data = data[place + np.repeat(starts, lengths)]
    values = (_BYTE_LOWER if lower else _BYTE)[data] * powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, blank: np.ndarray = BLANK) -> Words:
    """The words of each text, parted by the bytes that ``blank`` marks. ``lower``
    treats A-Z as a-z."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~blank[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1]] = inside[offsets[:-1]]
    ends = inside[:-1].copy()
    ends &= ~inside[1:]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    return Words(segment_hashes(data, starts, lengths, lower), starts, lengths, np.searchsorted(starts, offsets), data, offsets)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words (none if there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for step, power in enumerate(powers(_GRAM_STEP, n)[1:], 1):
        total += hashes[step : step + count] * power
    return mix(total)
