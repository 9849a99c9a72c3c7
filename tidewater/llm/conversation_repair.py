"""Cheapest repair of conversations whose turns are out of order, cut or repeated.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns, the assistant's last. Rows are kept, given another role
or deleted, and empty turns put in, so that the edits cost least.

How good the rest of a conversation can still become depends on four states only.
The costs of reaching a sound end from each of them, less the smallest, take few
different values, so the change that a block of four rows makes is looked up in a
table made once for all blocks (the method of the Four Russians). Lookups run from the
last row to the first. Then the blocks are opened in the other direction, where the
first letter that still leads to the least cost also gives the first of all
equally cheap edits in alphabetical order.

Conversations travel in parts of bounded size. Only one byte for each row of a
conversation comes together in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.operators.scratch import materialize

KEEP, RENAME, DELETE, INSERT = "KRDI"
INSERT_COST, DELETE_COST, RENAME_COST, CUT_COST = 5, 2, 1, 5
BLOCK = 4
PART_ROWS = 4_096
PART_CHARS = 4 << 20
BLANKS = " \t\n\v\f\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEXT = (USER, USER, ASSISTANT, USER)
AFTER_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = "sua?"
SOUND, BLANK, REPEATED, CUT = range(4)
# What matters of a row to the costs: its role and whether it is cut, or that it has to go.
SYMBOLS = [(role, cut) for role in ROLES for cut in (False, True)] + [None]
SYMBOL_OF_MARK = np.array([8 if fault in (BLANK, REPEATED) else 2 * role + (fault == CUT) for role in range(4) for fault in range(4)])


def edits(state: int, symbol: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that uses up a row, in alphabetical order."""
    found = {DELETE: (DELETE_COST, state)}
    if SYMBOLS[symbol]:
        role, cut = SYMBOLS[symbol]
        if (state, role) in AFTER_KEPT:
            found[KEEP] = (CUT_COST * cut, AFTER_KEPT[state, role])
        found[RENAME] = (RENAME_COST + CUT_COST * cut, AFTER_NEXT[state])
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(cost, INSERT_COST + costs[AFTER_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END = with_inserts([0, 99, 99, 0])


def costs_before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs from each state before a row, given those after it."""
    return with_inserts([min(cost + costs[to] for cost, to in edits(state, symbol).values()) for state in range(4)])


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], list[tuple[np.ndarray, np.ndarray]]]:
    """All cost vectors with 0 as the smallest cost, and for blocks of 1 to
    ``BLOCK`` rows the vector before each block and the cost taken off it, by the
    vector behind the block and the block's symbols read as a number."""
    vectors, steps = [END], []
    for vector in vectors:
        steps.append([])
        for symbol in range(len(SYMBOLS)):
            costs = costs_before(vector, symbol)
            least = min(costs)
            rest = tuple(cost - least for cost in costs)
            if rest not in vectors:
                vectors.append(rest)
            steps[-1].append((vectors.index(rest), least))
    one = to, off = np.array(steps).transpose(2, 0, 1)
    tables = [(to, off)]
    for _ in range(BLOCK - 1):
        behind, cost = tables[-1]
        tables.append((one[0][behind].transpose(0, 2, 1).reshape(len(vectors), -1), (cost[:, :, None] + one[1][behind]).transpose(0, 2, 1).reshape(len(vectors), -1)))
    return vectors, tables


@lru_cache(maxsize=1 << 16)
def open_block(state: int, symbols: tuple[int, ...], behind: int) -> tuple[str, int]:
    """First of the cheapest edits of a block in alphabetical order, and the state after it."""
    costs = [block_tables()[0][behind]]
    for symbol in reversed(symbols):
        costs.append(costs_before(costs[-1], symbol))
    letters = ""
    for symbol in symbols:
        now = costs.pop()
        while True:
            ways = {letter: (cost + costs[-1][to], to) for letter, (cost, to) in edits(state, symbol).items()}
            ways[INSERT] = (INSERT_COST + now[AFTER_NEXT[state]], AFTER_NEXT[state])
            letter = min(letter for letter, (cost, _) in ways.items() if cost == now[state])
            letters, state = letters + letter, ways[letter][1]
            if letter != INSERT:
                break
    return letters, state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Least cost of a repair, and the first such edits in alphabetical order."""
    vectors, tables = block_tables()
    head = len(symbols) % BLOCK
    blocks = symbols[head:].reshape(-1, BLOCK)
    numbers = blocks @ len(SYMBOLS) ** np.arange(BLOCK)[::-1]
    to, off = tables[-1]
    at, total, behind = 0, 0, []
    for number in numbers[::-1].tolist():
        behind.append(at)
        total += int(off[at, number])
        at = int(to[at, number])
    todo = [tuple(block) for block in blocks[::-1].tolist()]
    if head:
        number = int(symbols[:head] @ len(SYMBOLS) ** np.arange(head)[::-1])
        behind.append(at)
        todo.append(tuple(symbols[:head].tolist()))
        total += int(tables[head - 1][1][at, number])
        at = int(tables[head - 1][0][at, number])
    state, letters = START, []
    for block, after in zip(reversed(todo), reversed(behind), strict=True):
        own, state = open_block(state, block, after)
        letters.append(own)
    while END[state]:
        letters.append(INSERT)
        state = AFTER_NEXT[state]
    return total + vectors[at][START], "".join(letters)


def mark(role: str, text: str, seen: bool) -> int:
    """Role and first fault of a row as one number."""
    body = text.rstrip(BLANKS)
    fault = BLANK if not body else REPEATED if seen else SOUND if body[-1] in ".!?" else CUT
    return 4 * (ROLES.find(role[:1]) if role[:1] in tuple("sua") else 3) + fault


PART = "conv_id {kind}, roles array<string>, texts array<string>, digests array<string>, copies array<long>, marks binary, n_turns long, first_turn long, last_turn long"


def _parts(batches: Iterator[pa.RecordBatch], schema: pa.Schema, most_rows: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows as parts of conversations. A row of ``copies`` stands for that
    many equal rows; its mark is that of the first."""
    part: dict[str, list] = {}
    conv, chars, turns = None, 0, []
    done, held = [], 0

    def close() -> None:
        known = [t for t in turns if t is not None]
        done.append(part | {"conv_id": conv, "marks": bytes(part["marks"]), "n_turns": len(set(known)), "first_turn": min(known, default=None), "last_turn": max(known, default=None)})

    for batch in batches:
        for start in range(0, len(batch), 256):
            for new, turn, role, text, digest, copies in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                if not part or new != conv or len(part["marks"]) >= most_rows or chars >= PART_CHARS:
                    if part:
                        close()
                        held += chars
                    if held >= PART_CHARS:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
                    part, conv, chars, turns, seen = {name: [] for name in ("roles", "texts", "digests", "copies", "marks")}, new, 0, [], set()
                part["marks"].append(mark(role, text, digest in seen))
                seen.add(digest)
                turns.append(turn)
                chars += len(text)
                for name, value in (("roles", role), ("texts", text), ("digests", digest), ("copies", copies)):
                    part[name].append(value)
    if part:
        close()
        yield pa.RecordBatch.from_pylist(done, schema)


def all_marks(part: dict) -> np.ndarray:
    """Marks of every row of a part, copies and rows seen in earlier parts included."""
    marks, copies = np.frombuffer(part["marks"], np.uint8).copy(), np.array(part["copies"])
    again = marks // 4 * 4 + REPEATED
    if part["seen"]:
        earlier = np.isin(part["digests"], part["seen"]) & (marks % 4 != BLANK)
        marks[earlier] = again[earlier]
    rows = np.repeat(marks, copies)
    later = np.ones(len(rows), dtype=bool)
    later[np.cumsum(copies) - copies] = False
    later &= rows % 4 != BLANK
    rows[later] = np.repeat(again, copies)[later]
    return rows


def _mark_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([{**part, "marks": all_marks(part).tobytes()} for part in batch.to_pylist()], schema)


def report(parts: list[dict]) -> dict:
    """Faults, cost and edits of one conversation, given its parts in order."""
    sizes = [len(p["marks"]) for p in parts]
    marks = np.frombuffer(b"".join(p["marks"] for p in parts), np.uint8)
    roles, faults = marks // 4, marks % 4
    legal = np.isin(4 * roles[:-1] + roles[1:], [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")])
    cost, letters = cheapest_edits(SYMBOL_OF_MARK[marks])
    dated = [p for p in parts if p["n_turns"]]
    turns = sum(p["n_turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:], strict=False))
    # Each part gets the edits of its rows and the inserts before them, the last part also those at the end.
    edit = np.frombuffer(letters.encode(), np.uint8)
    used, made = np.cumsum(edit != ord(INSERT)), np.cumsum(edit != ord(DELETE))
    cuts = [0, *(int(np.searchsorted(used, rows)) + 1 for rows in np.cumsum(sizes)[:-1]), len(letters)]
    first = int(np.searchsorted(made, 1))
    opening = first < len(edit) and edit[first] == ord(KEEP) and roles[used[first] - 1] == ROLES.index("s")
    shares = [{"part": p["part"], "edits": letters[a:b], "assistant_next": bool(a and (made[a - 1] - opening) % 2 == 1)} for p, a, b in zip(parts, cuts, cuts[1:], strict=False)]
    return {
        "n_rows": len(marks), "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0,
        "blank": int((faults == BLANK).sum()), "duplicate": int((faults == REPEATED).sum()), "truncated": int((faults == CUT).sum()),
        "illegal": int((~legal).sum()), "cost": cost, "edits": letters, "shares": shares,
    }


def _report(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": row["conv_id"], **report(row["parts"])} for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repaired_turns(part: dict) -> list[dict]:
    """The turns that the edits of a part leave or put in."""
    rows = ((role, text) for role, text, n in zip(part["roles"], part["texts"], part["copies"], strict=True) for _ in range(n))
    turns, assistant_next = [], part["assistant_next"]
    for edit in part["edits"]:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            if edit != KEEP:
                role = "assistant" if assistant_next else "user"
            turns.append({"role": role, "text": text, "edit": edit})
            assistant_next = role[:1] == "u"
    return turns


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, len(batch) * PART_CHARS // max(batch.nbytes, 1))
        for i in range(0, len(batch), step):
            parts = batch.slice(i, step).to_pylist()
            yield pa.RecordBatch.from_pylist([{"conv_id": p["conv_id"], "part": p["part"], "turns": repaired_turns(p)} for p in parts], schema)


def _mapped(rows: DataFrame, run, schema: str) -> DataFrame:
    """``rows.mapInArrow`` of a function that also gets the Arrow schema of its result."""
    return rows.mapInArrow(partial(run, schema=to_arrow_schema(StructType.fromDDL(schema))), schema)


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Rows count in the order of ``turn`` (NULL first), equal ones by role and text.
    A row's first fault counts: blank, a repeat of an earlier row's role and text, or
    cut (its last character is none of ``.!?``). A role is told by its first letter.
    Keeping a row is free, a new role costs 1, deleting 2 (a must for blank and
    repeated rows), an empty turn put in 5, and a cut row that stays 5 more.

    Returns two tables. The first has one row for each conversation: ``conv_id``,
    ``n_rows``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours in an order
    that no sound conversation has), ``cost`` and ``edits``, a letter for each edit:
    K(eep), R(ename), D(elete), I(nsert), of equally cheap ones the first in
    alphabetical order. The second holds the repaired turns: ``conv_id``, ``part``
    (in the order of the conversation), and ``turns`` with role, text and edit, up to
    ``part_rows`` different rows in each part.

    NULL roles and texts count as empty; rows without a ``conv_id`` form one
    conversation. Other columns are ignored. The length of a conversation is limited
    only by the size of one string, as its edits are one.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    # Equal rows travel as one with a count, so no group of copies fills a task.
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    ordered = (
        counted.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", "role", "text", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest"), "copies")
    )
    parts = materialize(_mapped(ordered, partial(_parts, most_rows=part_rows), PART.format(kind=kind)).withColumn("part", F.monotonically_increasing_id()), "turns")
    marks = _mapped(
        _with_earlier_rows(parts).select("conv_id", "part", "digests", "copies", "marks", "seen", "n_turns", "first_turn", "last_turn"),
        _mark_rows, f"conv_id {kind}, part long, marks binary, n_turns long, first_turn long, last_turn long",
    )
    whole = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "marks", "n_turns", "first_turn", "last_turn"))).alias("parts"))
    numbers = ", ".join(f"{c} long" for c in ("n_rows", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    share = "struct<part: long, edits: string, assistant_next: boolean>"
    reports = materialize(_mapped(whole, _report, f"conv_id {kind}, {numbers}, edits string, shares array<{share}>"), "repairs")
    wanted = reports.select(F.explode("shares").alias("share")).select("share.*")
    repaired = _mapped(
        parts.join(wanted, "part").select("conv_id", "part", "roles", "texts", "copies", "edits", "assistant_next"),
        _repair, f"conv_id {kind}, part long, turns array<struct<role: string, text: string, edit: string>>",
    )
    return reports.drop("shares"), repaired


def _with_earlier_rows(parts: DataFrame) -> DataFrame:
    """Adds ``seen``: the digests of a part's rows that an earlier part of its
    conversation has too. Conversations of one part, nearly all, take no part in it."""
    several = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("conv_id").alias("long_one"))
    rows = (
        parts.join(several, F.col("conv_id").eqNullSafe(F.col("long_one")), "left_semi")
        .select("conv_id", "part", F.explode(F.array_distinct("digests")).alias("digest"))
    )
    first = F.min("part").over(Window.partitionBy("conv_id", "digest"))
    seen = rows.withColumn("first", first).where("part > first").groupBy("part").agg(F.collect_list("digest").alias("seen"))
    return parts.join(seen, "part", "left")
