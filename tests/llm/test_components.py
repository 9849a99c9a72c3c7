"""Links between rows with equal keys, and the groups they form."""

from __future__ import annotations

from collections import Counter

from tidewater.llm.components import LANES, connected_components, key_links


def test_frequent_key_is_linked_in_lanes(spark):
    rows = [(i, "often", 1) for i in range(100, 1100)] + [(i, "often", 2) for i in (7, 5, 5, 9)] + [(3, "once", 1), (4, None, 1), (6, None, 1)]
    links = key_links(spark.createDataFrame(rows, "id long, word string, part int"), "word", "part")
    found = links.collect()
    assert all(a > b for a, b in found) and len(found) == 999 + 2 + 1
    assert sum(n > 1 for n in Counter(b for _, b in found).values()) > LANES // 2
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {i: 100 for i in range(100, 1100)} | {5: 5, 7: 5, 9: 5, 4: 4, 6: 4}
