"""Byte-level byte-pair encoding of texts with a given vocabulary, and back.

The vocabulary comes from a ``tokenizers`` JSON file. A text is cut into pieces
by the byte-level split pattern; within a piece, neighbouring tokens are merged
by rank. A segment tree over the ranks of adjacent pairs has the leftmost pair
of the lowest rank at its root. Merging it changes three leaves, so a piece of
n bytes takes O(n log n) steps even when it is a hundred thousand letters long.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 400_000
REMEMBERED_LENGTH = 64
CELLS_AT_ONCE = 1 << 19
LONG_PIECE = 512
_NONE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it is
    printable, else the next letter from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encodes texts to token ids and decodes ids to texts."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab, letters = model["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges] + [_NONE])
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        self.by_pair: dict[int, int] = {}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.special_ids = {token: np.int32(i).tobytes() for token, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, NONE where they don't merge."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NONE)

    def merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed token ids of pieces of at most ``size`` bytes, a power of two.

        All pieces go through their merges side by side: row r of ``tree`` is
        the segment tree of piece r, with the pair that begins at token i in
        leaf ``size + i`` as its rank and place in one number.
        """
        rows, counts = len(pieces), np.array([len(p) for p in pieces])
        tokens = np.full((rows, size + 1), -1, np.int64)
        inside = np.arange(size + 1) < counts[:, None]
        tokens[inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (rows, 1))
        before = np.tile(np.arange(-1, size), (rows, 1))
        tree = np.full((rows, 2 * size), _NONE, np.int64)
        ranks = self.ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, size:] = np.where(ranks == _NONE, _NONE, (ranks << 32) | np.arange(size))
        level = size
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        open_rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(open_rows):
            r, root = open_rows, tree[open_rows, 1]
            left = root & 0xFFFFFFFF
            right = after[r, left]
            following, previous = after[r, right], before[r, left]
            tokens[r, left] = self.merged[root >> 32]
            tokens[r, right] = -1
            after[r, left] = following
            before[r, following] = left
            # Without a previous token the place is -1: the last leaf and the last column, which hold nothing.
            for place, rank in (
                (right, np.full(len(r), _NONE)),
                (left, self.ranks(tokens[r, left], tokens[r, following])),
                (previous % size, self.ranks(tokens[r, previous], tokens[r, left])),
            ):
                leaf = place + size
                tree[r, leaf] = np.where(rank == _NONE, _NONE, (rank << 32) | place)
                while leaf[0] > 1:
                    leaf = leaf >> 1
                    tree[r, leaf] = np.minimum(tree[r, 2 * leaf], tree[r, 2 * leaf + 1])
            open_rows = r[tree[r, 1] != _NONE]
        kept = tokens >= 0
        ids = tokens[kept].astype(np.int32).tobytes()
        ends = np.cumsum(np.count_nonzero(kept, axis=1)).tolist()
        return [ids[4 * a : 4 * b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_long(self, piece: bytes) -> bytes:
        """Packed token ids of one long piece, by the same tree with plain numbers."""
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n = len(tokens)
        size = 1 << (n - 1).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        if not self.by_pair:
            self.by_pair = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))

        def leaf(i: int) -> int:
            found = self.by_pair.get((tokens[i] << 32) | tokens[after[i]]) if i >= 0 and after[i] < n else None
            return _NONE if found is None else (found << 32) | i

        tree = [_NONE] * size + [leaf(i) for i in range(n)] + [_NONE] * (size - n)
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def put(i: int, value: int) -> None:
            i += size
            while i and tree[i] != value:
                tree[i] = value
                value = min(value, tree[i ^ 1])
                i >>= 1

        while tree[1] != _NONE:
            left = tree[1] & 0xFFFFFFFF
            right = after[left]
            tokens[left], tokens[right] = int(self.merged[tree[1] >> 32]), -1
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
            put(right, _NONE)
            put(left, leaf(left))
            if before[left] >= 0:
                put(before[left], leaf(before[left]))
        return np.array([t for t in tokens if t >= 0], np.int32).tobytes()

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed token ids of pieces not seen lately."""
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault(max(2, 1 << (len(piece.encode()) - 1).bit_length()), []).append(piece)
        found = {}
        for size, group in by_size.items():
            if size > LONG_PIECE:
                found.update((p, self.merge_long(p.encode())) for p in group)
                continue
            at_once = max(1, CELLS_AT_ONCE // size)
            for first in range(0, len(group), at_once):
                some = group[first : first + at_once]
                found.update(zip(some, self.merge([p.encode() for p in some], size), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts as packed 32-bit integers."""
        split: list[list[str]] = []
        for text in texts:
            pieces: list[str] = []
            for odd, part in enumerate(self.specials.split(text) if self.specials else [text]):
                pieces += [part] if odd % 2 else self.pieces.findall(part)
            split.append(pieces)
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(self.special_ids)
        new = self.learn({p for pieces in split for p in pieces if p not in self.known})
        self.known.update((p, ids) for p, ids in new.items() if len(p) <= REMEMBERED_LENGTH)
        known = self.known if all(len(p) <= REMEMBERED_LENGTH for p in new) else self.known | new
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokens spell; bytes that are no UTF-8 are replaced."""
        return self.spelled(ids).tobytes().decode("utf-8", "replace")

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        firsts = np.cumsum(lengths) - lengths
        return self.spelling[np.arange(int(lengths.sum())) + np.repeat(self.begins[ids] - firsts, lengths)]


ROWS_AT_ONCE = 256


@lru_cache(maxsize=2)
def coder_of(definition: str) -> BytePairCoder:
    """The coder of a vocabulary, built once in each worker process."""
    return BytePairCoder(definition)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _with(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``, an array of
    integers that replaces a column of that name. A NULL or empty text has no
    tokens (an empty array). Strings of special tokens in a text become these
    tokens, none are added. The vocabulary is read on the driver and broadcast."""
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    kept = docs.drop(ids_col)
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                coded = coder.encode([t or "" for t in part.column(at).to_pylist()])
                ends = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(coded), np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, ids_col])

    return kept.mapInArrow(run, _with(kept, ids_col, ArrayType(IntegerType())))


def decode_texts(coded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``coded`` with the text that ``ids_col`` spells in ``text_col``, special
    tokens included. A NULL or empty array gives an empty text."""
    definition = coded.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    kept = coded.drop(text_col)
    at = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                lists = part.column(at)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ends = np.cumsum(counts)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                texts = pa.array([coder.decode(ids[e - n : e]) for n, e in zip(counts, ends, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    return kept.mapInArrow(run, _with(kept, text_col, StringType()))
