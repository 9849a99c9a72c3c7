"""Shards are even and gapless, and few rows move when one is added."""

from __future__ import annotations

from collections import Counter, defaultdict

from tidewater.llm.sharding import assign_shards


def test_even_shards_and_limited_movement(spark):
    keys = [*range(3000), *[7] * 1500, *[None] * 300]
    rows = spark.createDataFrame([(k, i, "x") for i, k in enumerate(keys)], "doc_id long, n long, arc string").repartition(4)
    before = {r.n: r for r in assign_shards(rows, "doc_id", 7).collect()}
    assert sorted(before) == list(range(len(keys)))
    sizes = Counter(r.shard for r in before.values())
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for r in before.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    after = {r.n: r.shard for r in assign_shards(rows, "doc_id", 8).collect()}
    assert sum(after[n] != before[n].shard for n in range(3000)) < 0.6 * 3000
    assert assign_shards(rows.limit(0), "doc_id", 7).count() == 0
