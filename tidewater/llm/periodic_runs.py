"""Stretches of a text that repeat themselves, and texts without the repeats.

A run is a stretch of words with a smallest period that no neighbouring word
extends. The first phase of Baier's suffix sorter groups the suffixes of a
sequence by the longest Lyndon word they begin with, for the order of the words
and for its reverse. Every run holds copies of such a word one after another (its
Lyndon root), so equal groups one root apart give the runs, and the longest common
extension to both sides gives their ends.

A run that repeats often enough consists of short word sequences that occur more
than once, so only stretches of a text made of such sequences are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import Words, gram_hashes, mix, text_slices, words_of

RUN = "struct<start: long, length: long, period: long>"


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Longest Lyndon word at each place of ``symbols`` (numbers from 0, each in
    use): its length, and a number that only places with the same word share.

    Groups of places are taken from the greatest down. Each place of a group sends
    its word to the nearest place on the left that is in a lower group. Places that
    receive the word equally often leave their group for a new one just above it.
    """
    count = max(symbols, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    group, length = list(symbols), [1] * count
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    # Nearest place up to each one that is still in a lower group. Places count from 1 here; 0 is the start of the text.
    lower = list(range(len(symbols) + 1))
    now = count - 1
    while now >= 0:
        own = [place for place in members[now] if group[place] == now]
        for place in own:
            lower[place + 1] = place
        received: dict[int, int] = {}
        for place in own:
            while lower[place] != place:
                lower[place] = lower[lower[place]]
                place = lower[place]
            if place:
                received[place - 1] = received.get(place - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in received.items():
            moves.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moves, reverse=True):
            new, places = len(members), moves[times, old]
            members.append(places)
            length.append(length[old] + times * length[now])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in places:
                group[place] = new
        now = below[now]
    return [length[g] for g in group], group


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements that two sequences share from their start on."""
    at, step, end = 0, 16, min(len(a), len(b))
    while at < end:
        differ = a[at : min(at + step, end)] != b[at : min(at + step, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return end


def runs_of(symbols: np.ndarray, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence, in order, that have at
    least ``least`` elements and ``exponent`` (2 or more) periods."""
    found = set()
    _, symbols = np.unique(symbols, return_inverse=True)
    for order in (symbols, symbols.max(initial=0) - symbols):
        lengths, group = lyndon_groups(order.tolist())
        for place, period in enumerate(lengths):
            if place >= period and group[place - period] == group[place]:
                continue
            end = place + period
            while end < len(group) and group[end] == group[place]:
                end += period
            # All but one of a run's periods are whole roots wherever the run begins.
            if end - place < (exponent - 1) * period:
                continue
            start = place - common_extension(symbols[:place][::-1], symbols[: place + period][::-1])
            end += common_extension(symbols[end:], symbols[end - period :])
            if end - start >= max(least, exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: Words, exponent: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches in which every word
    belongs to a sequence that its text has more than once. No run lies outside."""
    # In a run of length L and period p, all sequences of up to L - 2p + 1 words occur again one period away.
    width = min(max(least, exponent * p) - 2 * p + 1 for p in range(1, least + 1))
    grams = gram_hashes(words.hashes, width)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = text[: len(grams)] == text[width - 1 :]
    keys = mix(grams[inside] + text[: len(grams)][inside].astype(np.uint64))
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    again = np.flatnonzero(inside)[order[same[1:] | same[:-1]]] if len(keys) else order
    size = len(words.hashes) + 1
    covered = np.cumsum(np.bincount(again, minlength=size) - np.bincount(again + width, minlength=size))[:-1] > 0
    edge = np.zeros(size, dtype=bool)
    edge[words.first] = True
    around = np.concatenate([[False], covered, [False]])
    begins, ends = covered & (edge[:-1] | ~around[:-2]), covered & (edge[1:] | ~around[2:])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    lengths = words.lengths[kept] + 1
    ends = np.cumsum(lengths)
    data = np.append(words.data, np.uint8(0))[np.arange(int(lengths.sum())) + np.repeat(words.starts[kept] - ends + lengths, lengths)]
    data[ends - 1] = 0x20
    bounds = np.append(0, ends)[np.append(0, np.cumsum(kept))[words.first]]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    offsets = bounds - np.append(0, np.cumsum(bounds[1:] > bounds[:-1]))
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, last))])


def _search(exponent: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                words = words_of(data, offsets)
                runs: list[list[dict[str, int]]] = [[] for _ in range(len(part))]
                repeats = np.zeros(len(words.hashes) + 1, np.int64)
                for begin, end in zip(*repetitive_stretches(words, exponent, least), strict=True):
                    text = int(np.searchsorted(words.first, begin, side="right")) - 1
                    for start, length, period in runs_of(words.hashes[begin:end], exponent, least) if end - begin >= least else ():
                        runs[text].append({"start": int(begin - words.first[text]) + start, "length": length, "period": period})
                        repeats[begin + start + period] += 1
                        repeats[begin + start + length] -= 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(np.diff(words.first)),
                        pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                        joined_words(words, np.cumsum(repeats)[:-1] == 0).cast(pa.string()),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )

    return run


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exponent: int = 4, least: int = 6) -> DataFrame:
    """Periodic runs of every text, one row per row of ``docs``.

    Returns ``(id_col, n_words long, runs array, collapsed string)``. ``runs``
    holds the start (in words, from 0), length and smallest period of every run of
    at least ``least`` words and ``exponent`` periods, by start and period.
    ``collapsed`` is the text with one period left of each run: its words joined by
    one space, without those that any run has after its first period.

    A NULL, empty or blank text has no words, no runs and an empty ``collapsed``.
    Rows without an id or with a repeated one are treated like all others. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_search(exponent, least), f"id {kind}, n_words long, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)
