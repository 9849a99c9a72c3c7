"""Conversation repair against a search through all edits. All turns are made up."""

from __future__ import annotations

import random
from functools import cache

import pytest

from tidewater.llm.conversation_repair import repair_conversations


def order(value):
    return (value is not None, value)


def repaired_by_hand(rows):
    """Everything the repair reports, by trying every edit of every row."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (order(r[0]), r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    def following(output, role):
        return role == "u" and output != "u" or role == "a" and output == "u" or role == "s" and not output

    @cache
    def best(i, last, inserts):
        """Cheapest rest as (cost, letters, turns), the first in alphabetical order."""
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        new = "assistant" if last == "u" else "user"
        if inserts < 3:
            cost, letters, turns = best(i, new[0], inserts + 1)
            options.append((cost + 5, "I" + letters, ((new, ""), *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, turns = best(i + 1, last, 0)
            options.append((cost + 2, "D" + letters, turns))
            if faults[i] not in ("blank", "duplicate"):
                cut = 5 * (faults[i] == "truncated")
                if following(last, role[:1]):
                    cost, letters, turns = best(i + 1, role[0], 0)
                    options.append((cost + cut, "K" + letters, ((role, text), *turns)))
                cost, letters, turns = best(i + 1, new[0], 0)
                options.append((cost + cut + 1, "R" + letters, ((new, text), *turns)))
        return min(options) if options else (10**9, "", ())

    cost, letters, turns = best(0, "", 0)
    dated = {t for t, _, _ in rows if t is not None}
    return {
        "n_rows": len(rows), "gaps": max(dated) - min(dated) + 1 - len(dated) if dated else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)),
        "cost": cost, "edits": letters,
    }, list(turns)


def made_up(rng, rows):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Well", "Fine. ", "", " \n", None, "é", "Ça va?", *(f"Line {i}." for i in range(12))]
    return [(None if rng.random() < 0.1 else rng.randint(0, 2 * rows), rng.choice(roles), rng.choice(texts)) for _ in range(rows)]


@pytest.mark.parametrize("part_rows", [3, 4096])
def test_equal_to_a_search_through_all_edits(spark, part_rows):
    rng = random.Random(part_rows)
    conversations = {i: made_up(rng, rng.randint(1, 14)) for i in range(300)}
    conversations[None] = made_up(rng, 9)
    conversations[300] = [(1, "user", "Same again.")] * 50 + [(0, "system", "Be kind."), (2, "assistant", "All right.")]
    conversations[301] = [row for n in range(0, 200, 2) for row in ((n, "user", f"Question {n}?"), (n + 1, "assistant", f"Answer {n % 60}."))]
    turns = spark.createDataFrame([(c, *r, "ignored") for c, rows in conversations.items() for r in rows], "conv_id long, turn long, role string, text string, cost string")
    reports, repaired = repair_conversations(turns.repartition(5), part_rows)
    rows = {r.conv_id: r.asDict() for r in reports.collect()}
    texts = {}
    for part in repaired.orderBy("part").collect():
        texts.setdefault(part.conv_id, []).extend((t.role, t.text) for t in part.turns)
    assert rows.keys() == conversations.keys()
    for conv_id, own in conversations.items():
        expected, left = repaired_by_hand(own)
        assert rows[conv_id] == {"conv_id": conv_id, **expected}
        assert texts.get(conv_id, []) == left


def test_no_rows(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.collect() == repaired.collect() == []
