"""Licence notices in texts, found as chains of long exact matches.

All words of the known notices form one generalised suffix automaton, a small
table that goes to every task. A text is streamed through it once: after each word
the automaton knows the longest stretch that ends there and also stands in some
notice. Stretches that cannot be made longer are chained in the order they have in
the notice. A chain that covers enough of a notice is a copy of it, whatever was
changed, put in or left out.

Most words of most texts never enter the automaton: two neighbouring words that
no notice has side by side end every match, and are found for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import text_slices, words_of

# A word consists of letters and digits; all characters beyond ASCII count as letters.
NOT_A_LETTER = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

PHRASES = {
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "gpl": ["gnu general public license"],
    "mit": ["mit license"],
}

# Opening or permission notices of common licences, as their authors publish them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction"
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}


class Match(NamedTuple):
    """A stretch of ``length`` words at ``start`` of the text and ``at`` of a notice."""

    start: int
    length: int
    at: int


class Automaton:
    """Suffix automaton over several sequences of numbers. State 0 is the empty
    stretch; ``length`` is that of the longest stretch of a state, and ``link`` leads
    to the state of the longest shorter stretch with more places."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._append(last, symbol)
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self.step[state][symbol]
                self.places[state].append((number, end))
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of ``state``'s longest stretch with ``symbol`` behind it."""
        after = self.step[state][symbol]
        if self.length[after] == self.length[state] + 1:
            return after
        own = self._state(self.length[state] + 1, dict(self.step[after]), self.link[after])
        self.link[after] = own
        while state >= 0 and self.step[state].get(symbol) == after:
            self.step[state][symbol] = own
            state = self.link[state]
        return own

    def _append(self, last: int, symbol: int) -> int:
        if symbol in self.step[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.step[last]:
            self.step[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def stream(self, symbols: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, the state and length of the longest known stretch that ends there."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.step[state]:
                state, length = self.step[state][symbol], length + 1
            yield state, length


def chain(matches: list[Match], gap: int) -> list[tuple[int, int, int]]:
    """Best chains ``(start, end, covered words)`` of the matches with one notice.

    A chain keeps the order of its matches in text and notice, with at most ``gap``
    words of text between two of them. Words that two of its matches share count once.
    Each match belongs to one chain, the one that covers most.
    """
    matches = sorted(matches)
    best, before, first = [m.length for m in matches], [-1] * len(matches), 0
    longest = max((m.length for m in matches), default=0)
    for i, m in enumerate(matches):
        while matches[first].start + longest + gap < m.start:
            first += 1
        for j in range(first, i):
            o = matches[j]
            shared = max(0, o.start + o.length - m.start, o.at + o.length - m.at)
            if o.start < m.start <= o.start + o.length + gap and o.at < m.at and shared < m.length and best[j] + m.length - shared > best[i]:
                best[i], before[i] = best[j] + m.length - shared, j
    chains, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: (-best[i], i)):
        start, at = i, i
        while at >= 0 and at not in used:
            used.add(at)
            start, at = at, before[at]
        if at < 0:
            chains.append((matches[start].start, matches[i].start + matches[i].length, best[i]))
    return sorted(chains)


class Notices:
    """The known notices and phrases as an automaton over numbered words."""

    def __init__(self, notices: Mapping[str, Sequence[str]], phrases: Mapping[str, Sequence[str]], least: int, gap: int, share: float) -> None:
        texts = [(label, text, whole) for known, whole in ((notices, False), (phrases, True)) for label, own in known.items() for text in own]
        encoded = [text.encode() for _, text, _ in texts]
        words = words_of(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]), lower=True, blank=NOT_A_LETTER)
        self.least, self.gap, self.share = least, gap, share
        self.words, numbers = np.unique(words.hashes, return_inverse=True)
        sequences = [numbers[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        if least < 2 or any(len(s) < 2 for s in sequences):
            raise ValueError("notices, phrases and matches need at least two words")
        self.pairs = np.unique([a * len(self.words) + b for s in sequences for a, b in zip(s, s[1:], strict=False)])
        self.labels, self.lengths, self.whole = [label for label, _, _ in texts], [len(s) for s in sequences], [whole for _, _, whole in texts]
        self.automaton = Automaton(sequences)
        # Phrases with which the stretches of a state can end: its longest one, and those of all states above it.
        self.ending: list[list[int]] = [[] for _ in self.automaton.step]
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            own = [n for n, end in self.automaton.places[state] if self.whole[n] and end == self.lengths[n] == self.automaton.length[state]]
            self.ending[state] = self.ending[self.automaton.link[state]] + own

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """First word and word numbers of each stretch of two or more words whose
        neighbours all stand side by side in some notice."""
        number = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        known = self.words[number] == hashes
        joined = np.zeros(len(hashes) + 1, dtype=bool)
        joined[1:-1] = known[:-1] & known[1:] & np.isin(number[:-1] * len(self.words) + number[1:], self.pairs)
        joined[first] = False
        begins, ends = np.flatnonzero(joined[1:] & ~joined[:-1]), np.flatnonzero(joined[:-1] & ~joined[1:])
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            yield begin, number[begin : end + 1].tolist()

    def scan(self, stretches: Sequence[tuple[int, list[int]]]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Phrases ``(label, start, length)`` and notices ``(label, start, length, share)`` of one text."""
        phrases: list[tuple[str, int, int]] = []
        matches: dict[int, list[Match]] = {}
        for begin, numbers in stretches:
            state = length = 0
            for end, (now, reached) in enumerate([*self.automaton.stream(numbers), (0, 0)], begin):
                if length >= self.least and reached <= length:
                    for n, at in self.automaton.places[state]:
                        if not self.whole[n]:
                            matches.setdefault(n, []).append(Match(end - length, length, at - length))
                state, length = now, reached
                phrases += [(self.labels[n], end + 1 - self.lengths[n], self.lengths[n]) for n in self.ending[now] if self.lengths[n] <= reached]
        found = [
            (self.labels[n], start, end - start, covered / self.lengths[n])
            for n, own in matches.items() for start, end, covered in chain(own, self.gap) if covered >= self.share * self.lengths[n]
        ]
        return sorted(phrases, key=lambda p: (p[1], p[0])), sorted(found, key=lambda f: (f[1], f[0]))


def _scan(known: Notices):
    place = [("label", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
    kinds = [pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("share", pa.float64())]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                words = words_of(data, offsets, lower=True, blank=NOT_A_LETTER)
                texts: dict[int, list[tuple[int, list[int]]]] = {}
                for begin, numbers in known.stretches(words.hashes, words.first):
                    text = int(np.searchsorted(words.first, begin, side="right")) - 1
                    texts.setdefault(text, []).append((begin - int(words.first[text]), numbers))
                found = [known.scan(texts.get(text, ())) for text in range(len(part))]
                columns = [pa.array([[dict(zip([f.name for f in kind.value_type], x, strict=True)) for x in row[i]] for row in found], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(words.first)), *columns], ["id", "n_words", "phrases", "notices"])

    return run


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES, phrases: Mapping[str, Sequence[str]] = PHRASES,
    least: int = 4, gap: int = 12, share: float = 0.6,
) -> DataFrame:
    """Licence notices and phrases of every text, one row per row of ``docs``.

    Words are runs of letters and digits with A-Z lower-cased, numbered from 0.
    Returns ``(id_col, n_words long, phrases array, notices array)``: ``phrases``
    holds the label, start and length of every place where a phrase stands word for
    word, overlapping ones included. ``notices`` holds the same and the covered share
    for each stretch that has at least ``share`` of the words of a notice, in
    matches of ``least`` words or more with up to ``gap`` other words in between.

    ``notices`` and ``phrases`` map a label to texts of two words or more. They are
    sent to every task: keep them to some ten thousand words. A NULL, empty or blank
    text has no words and finds nothing. Rows without an id or with a repeated one are
    treated like all others. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    place = "label: string, start: long, length: long"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, phrases array<struct<{place}>>, notices array<struct<{place}, share: double>>"
    return rows.mapInArrow(_scan(Notices(notices, phrases, least, gap, share)), schema).withColumnRenamed("id", id_col)
