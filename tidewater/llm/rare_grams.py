"""Keys that texts with similar n-gram sets have in common, and few others do.

Put the grams of all texts in one order, rare ones first. Two sets that share at
least ``percent`` of their grams then also share one of their first grams: of a
set of n, the first ``n - ceil(n * percent / 100) + 1``. These are its keys. A gram
that no other text has is no key, so a text needs keys only if nearly all of its
grams occur elsewhere. Phrases that many texts use come late in the order and join
nothing that is not made of them.

How many texts have a gram is counted in ranges of gram hashes, each by one task.
Grams travel packed, by text and range. The few that a fair part of all texts have
would fill a task: they are found in a sample beforehand and come last in the order
without being counted, which changes how many keys there are, not what they join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import Words, gram_hashes, text_slices, words_of

GRAMS_A_TASK = 2_000_000
SAMPLED_TEXTS = 5_000
FREQUENT_SHARE = 0.01
LEAST_FREQUENT = 32
UNCOUNTED = 2**31 - 1
PACKED = "part int, ids binary, spare binary, counts binary, grams binary"


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct ``n``-grams of each text: all words as one gram when
    there are fewer than ``n``, nothing without words."""
    grams, sets = gram_hashes(words.hashes, n), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = np.sort(grams[a : b - n + 1]) if b - a >= n else gram_hashes(words.hashes[a:b], b - a) if b > a else grams[:0]
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return sets


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Stretches of an array, each as one binary value."""
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), data])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pack(part: np.ndarray, owner: np.ndarray, ids: np.ndarray, spare: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Values of texts as one row for each part: the ids and ``spare`` numbers of its
    texts, how many values each has, and the values. ``owner`` numbers the texts."""
    order = np.lexsort((owner, part))
    part, owner = part[order], owner[order]
    new_text = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))[: len(part)])
    new_part = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    texts, ends = np.append(np.searchsorted(new_text, new_part), len(new_text)), np.append(new_part, len(part))
    counts, owners = np.diff(np.append(new_text, len(part))).astype(np.int32), owner[new_text]
    return [
        pa.array(part[new_part].astype(np.int32)), _binary(ids[owners], texts), _binary(spare[owners].astype(np.int32), texts), _binary(counts, texts),
        *(_binary(v[order], ends) for v in values),
    ]


def _sampled_grams(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(words_of(data, offsets, lower=True), n)).view(np.int64))], ["gram"])


def frequent_grams(rows: DataFrame, texts: int, n: int) -> np.ndarray:
    """Sorted grams that at least ``FREQUENT_SHARE`` of the texts have, as far as a
    sample tells: at most the average set size divided by that share."""
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLED_TEXTS / max(texts, 1)))
    least = max(LEAST_FREQUENT, FREQUENT_SHARE * min(texts, SAMPLED_TEXTS))
    counts = sample.mapInArrow(partial(_sampled_grams, n=n), "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return np.sort(counts.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def _packed_grams(batches: Iterator[pa.RecordBatch], n: int, percent: int, parts: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All grams of the texts by range of their hashes: range and the lowest 32
    bits tell them apart well enough. Equal sets of a task are sent once."""
    seen: set[tuple[int, int, int]] = set()
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            sets = shingle_sets(words_of(data, offsets, lower=True), n)
            for i, s in enumerate(sets):
                digest = (len(s), int(s.sum()), int((s * (s | np.uint64(1))).sum()))
                if digest in seen:
                    sets[i] = s[:0]
                seen.add(digest)
            sizes = np.array([len(s) for s in sets])
            grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            known = np.searchsorted(frequent, grams).clip(max=max(len(frequent) - 1, 0))
            common = frequent[known] == grams if len(frequent) else np.zeros(len(grams), dtype=bool)
            counted = sizes - np.bincount(owner[common], minlength=len(sizes))
            # How many grams of a text may be dropped as unique or too far back in the order.
            spare = counted - (sizes - -(-sizes * percent // 100) + 1)
            place = np.arange(int(common.sum()))
            among = place - place[np.searchsorted(owner[common], owner[common])] if len(place) else place
            part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            # Only texts made of frequent grams have any among their keys. These go to parts of their own, dealt out by text.
            first = np.zeros(len(grams), dtype=bool)
            first[common] = among < -spare[owner[common]]
            part[first] = parts + owner[first] % parts
            sent = ~common | first
            ids = rows.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(pack(part[sent], owner[sent], ids, spare, grams[sent].astype(np.uint32)), PACKED.replace(" int", "").replace(" binary", "").split(", "))


def _shared_grams(table: pa.Table, parts: int) -> pa.Table:
    """The grams of a range that several texts have, with their number of texts."""
    part = table["part"][0].as_py()
    ids, spare, counts, grams = (_joined(table[c], k) for c, k in (("ids", np.int64), ("spare", np.int32), ("counts", np.int32), ("grams", np.uint32)))
    owner = np.repeat(np.arange(len(ids)), counts)
    if part < parts:
        _, number, texts = np.unique(grams, return_inverse=True, return_counts=True)
        texts = texts[number]
    else:
        texts = np.full(len(grams), UNCOUNTED)
    shared = texts > 1
    group = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
    keys = grams.astype(np.int64) | np.int64(min(part, parts)) << 32
    columns = pack(group[owner[shared]], owner[shared], ids, spare, keys[shared], texts[shared].astype(np.int32))
    return pa.Table.from_arrays(columns, ["part", "ids", "spare", "counts", "grams", "texts"])


def _first_grams(table: pa.Table) -> pa.Table:
    """Of each text, the shared grams that are among its first ones."""
    ids, spare, counts, grams, texts = (
        _joined(table[c], k) for c, k in (("ids", np.int64), ("spare", np.int32), ("counts", np.int32), ("grams", np.int64), ("texts", np.int32))
    )
    known, owner = np.unique(ids, return_inverse=True)
    least = np.full(len(known), UNCOUNTED)
    np.minimum.at(least, owner, spare)
    owner = np.repeat(owner, counts)
    order = np.lexsort((grams, texts, owner))
    owner, size = owner[order], np.bincount(owner, minlength=len(known))
    wanted = np.arange(len(owner)) - (np.cumsum(size) - size)[owner] < (size - least)[owner]
    return pa.table({"id": pa.array(known[owner[wanted]]), "key": pa.array(grams[order][wanted])})


def rare_keys(rows: DataFrame, texts: int, grams: int, n: int, percent: int) -> DataFrame:
    """Keys ``(id, key)`` of the texts in ``rows(id long, text)``, without NULL ids.

    Any two rows with different gram sets A and B and ``100 * |A & B| >= percent *
    |A | B|`` have a key in common, or one of them does with a row whose set equals the
    other's. ``texts`` and ``grams`` are the number of rows and of all their grams.
    """
    parts = 1 + grams // GRAMS_A_TASK
    packed = partial(_packed_grams, n=n, percent=percent, parts=parts, frequent=frequent_grams(rows, texts, n))
    shared = rows.mapInArrow(packed, PACKED).groupBy("part").applyInArrow(lambda table: _shared_grams(table, parts), f"{PACKED}, texts binary")
    return shared.groupBy("part").applyInArrow(_first_grams, "id long, key long")
