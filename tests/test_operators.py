"""Operators against brute-force versions on generated rows with NULLs,
repeated rows and hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.checks import duplicate_keys, key_violations, missing_references
from tidewater.operators.dedup import keep_latest
from tidewater.operators.joins import lookup
from tidewater.operators.keys import add_dense_key
from tidewater.operators.versions import close_intervals


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _sort_key(values):
    """Python ordering with NULL below every value, as Spark orders structs."""
    return tuple((0,) if v is None else (1, v) for v in values)


def test_keep_latest_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        key = rnd.choice([1, 2, 3, 4, 5, None])
        day = rnd.choice([None, dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2021, 1, 1)])
        name = rnd.choice(["a", "b", None, "c"])
        rows.append((key, day, name))
    rows += [(9, dt.date(2020, 1, 1), "x")] * 50  # one key holding many identical rows
    df = spark.createDataFrame(rows, "k int, d date, n string")
    got = sorted((tuple(r) for r in keep_latest(df, ["k"], ["d"]).collect()), key=_sort_key)
    best = {}
    for k, d, n in rows:
        if k not in best or _sort_key((d, n)) > _sort_key((best[k][1], best[k][2])):
            best[k] = (k, d, n)
    assert got == sorted(best.values(), key=lambda r: _sort_key(r))


def _versions(spark, seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["A", "B", "C", None])
        start = rnd.choice([None, dt.date(2020, 1, 1), dt.date(2020, 6, 1), dt.date(2021, 1, 1)])
        pid = rnd.choice([1, 2, 3, None])
        rows.append((g, start, pid, rnd.choice(["x", "y"])))
    rows += [("H", dt.date(2022, 1, 1), 7, "x")] * 40 + [("H", dt.date(2023, 1, 1), 8, "y")] * 3
    return spark.createDataFrame(rows, "g string, s date, pid int, v string")


def test_close_intervals_matches_window(spark):
    for seed in range(3):
        df = _versions(spark, seed)
        got = close_intervals(df, F.col("g"), start="s", tie_break=["pid"], end="e")
        w = Window.partitionBy("g").orderBy(
            F.col("s").asc_nulls_first(), F.col("pid").asc_nulls_first(), F.col("v").asc_nulls_first()
        )
        expected = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
        assert _rows(got) == _rows(expected)


def test_dense_keys_are_one_to_n_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 50, 60]), rnd.choice(["a", "b", None])) for _ in range(500)]
    rows += [(7, "hot")] * 400  # a third of the rows are one identical row
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = add_dense_key(df, "key", [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()])
    out = keyed.df.collect()
    assert keyed.rows == len(rows)
    assert sorted(r["key"] for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["key"])]
    assert ordered == sorted(ordered, key=_sort_key)
    assert Counter((r["a"], r["b"]) for r in out) == Counter(rows)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 37, f"n{i % 11}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            keyed = add_dense_key(df.repartition(int(parts)), "key", order)
            results.append(Counter((r["a"], r["b"], r["key"]) for r in keyed.df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # identical rows may swap keys, so compare each (row -> set of keys)
    def by_row(c):
        out = {}
        for (a, b, k), n in c.items():
            out.setdefault((a, b), set()).add(k)
        return out

    assert by_row(results[0]) == by_row(results[1])


def test_lookup_equals_plain_left_join(spark):
    rnd = random.Random(9)
    left = [(rnd.choice(["hot"] * 5 + ["a", "b", "zz", None]), i) for i in range(600)]
    right = [("hot", v) for v in range(1, 60)] + [("a", 3), ("b", 4), ("b", 8), (None, 5), ("c", 6)]
    ldf = spark.createDataFrame(left, "k string, i int")
    rdf = spark.createDataFrame(right, "rk string, v int")
    plain = ldf.join(rdf, ldf["k"] == rdf["rk"], "left").select("k", "i", "v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in (before, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            assert _rows(lookup(ldf, rdf, F.col("k"), F.col("rk")).select("k", "i", "v")) == _rows(plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_key_checks_find_planted_problems(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "id bigint")
    got = _rows(key_violations(df, "id", "t"))
    assert got == Counter({("t", 2, 2): 1, ("t", None, 2): 1})
    assert _rows(duplicate_keys(df, "id", "t")) == Counter({("t", 2, 2): 1})


def test_missing_references(spark):
    fact = spark.createDataFrame([(1, 10), (2, 10), (None, 10), (1, 99), (1, 10)], "ck long, pk long")
    dim_c = spark.createDataFrame([(1,), (1,)], "customer_key long")
    dim_p = spark.createDataFrame([(10,)], "product_key long")
    got = missing_references(fact, [("ck", dim_c, "customer_key"), ("pk", dim_p, "product_key")])
    assert _rows(got) == Counter({(2, 10): 1, (None, 10): 1, (1, 99): 1})


def test_dense_keys_expand_large_copy_groups_in_chunks(spark, monkeypatch):
    from tidewater.operators import keys as keys_module

    monkeypatch.setattr(keys_module, "CHUNK", 7)
    rows = [(1, "a")] * 50 + [(2, "b")] * 3 + [(0, None)] * 9 + [(3, "c")]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = keys_module.add_dense_key(df, "key", [F.col("a").asc_nulls_first()])
    out = keyed.df.collect()
    assert keyed.rows == len(rows) and sorted(r.key for r in out) == list(range(1, len(rows) + 1))
    by_key = {r.key: (r.a, r.b) for r in out}
    assert [by_key[k] for k in range(1, len(rows) + 1)] == sorted(rows, key=lambda r: r[0])


def test_expand_copies_in_chunks(spark):
    from tidewater.operators.copies import expand

    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 23), (None, 5), ("d", 7)], "v string, n long")
    got = Counter(r.v for r in expand(df, "n", chunk=7).collect())
    assert got == Counter({"a": 1, "c": 23, None: 5, "d": 7})


def test_close_intervals_with_a_large_copy_group(spark, monkeypatch):
    from tidewater.operators import copies

    monkeypatch.setattr(copies, "CHUNK", 4)
    rows = [("P", dt.date(2020, 1, 1), 1)] * 30 + [("P", dt.date(2021, 1, 1), 2), ("Q", None, 3), ("Q", None, 3)]
    df = spark.createDataFrame(rows, "g string, s date, pid int")
    got = close_intervals(df, F.col("g"), start="s", tie_break=["pid"], end="e")
    w = Window.partitionBy("g").orderBy(F.col("s").asc_nulls_first(), F.col("pid").asc_nulls_first())
    expected = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert _rows(got) == _rows(expected)
