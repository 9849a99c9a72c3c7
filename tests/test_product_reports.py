"""Margins and pairs of products against plain Python over made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.plans.product_reports import product_margins, products_bought_together
from tidewater.plans.warehouse import Build

SALES = "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
PRODUCTS = "prd_id long, sls_prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date"


def build(spark, sales, products=()):
    return Build({}, stored={"silver_sales": spark.createDataFrame(sales, SALES), "silver_products": spark.createDataFrame(list(products), PRODUCTS)})


def test_margins_with_overlapping_and_open_versions(spark):
    rng = random.Random(1)
    day = lambda: None if rng.random() < 0.15 else dt.date(2024, 12, 1) + dt.timedelta(rng.randrange(60))
    number = lambda: rng.choice(["a", "A", "a ", "B", " b", "c", None])
    products = [(rng.choice([None, 1, 2, 3]), number(), rng.choice([0, 5, 5, 9]), day(), day()) for _ in range(40)]
    sales = [("o", number(), day(), rng.choice([None, 10, 20]), rng.choice([None, 0, 1, 3])) for _ in range(2000)]
    low = dt.date.min
    key = lambda k: k and k.rstrip(" ").upper()
    expected = defaultdict(lambda: [0, 0, None, None, None])
    for _, product, date, amount, units in sales:
        fits = [p for p in products if date and product and key(p[1]) == key(product) and (p[3] or low) <= date and (p[4] is None or date <= p[4])]
        out = expected[key(product), date and date.year]
        if fits and amount is not None and units is not None:
            cost = max(fits, key=lambda p: (p[3] or low, p[0] or 0, p[2]))[2] * units
            out[0] += 1
            out[2:] = [(a or 0) + b for a, b in zip(out[2:], (amount, cost, amount - cost), strict=True)]
        else:
            out[1] += 1
    got = {(r[0], r[1]): list(r[2:]) for r in product_margins(build(spark, sales, products)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("products_a_task", [1000, 7])
def test_pairs_of_all_orders_however_large(spark, products_a_task):
    rng = random.Random(2)
    lines = [(rng.choice(["1", "2", "2 ", None, *map(str, range(3, 60))]), rng.choice(["x", "X ", " x", None, *map(str, range(30))])) for _ in range(600)]
    lines += [("huge", str(i)) for i in range(80)] * 2
    orders = defaultdict(set)
    for order, product in lines:
        if order is not None and product is not None:
            orders[order].add(product.rstrip(" ").upper())
    alone = Counter(p for own in orders.values() for p in own)
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    sales = [(order, product, None, None, None) for order, product in lines]
    rows = products_bought_together(build(spark, sales), products_a_task).collect()
    assert len(rows) == len(pairs)
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}


def test_a_huge_order_is_dealt_out(spark):
    """No group of the pair join holds more than one part of an order on each side."""
    b = build(spark, [("huge", str(i), None, None, None) for i in range(500)])
    assert products_bought_together(b, 50).agg(F.count("*"), F.min("orders"), F.max("orders")).first() == (500 * 499 // 2, 1, 1)


def test_pairs_are_only_counted(spark):
    """Pairs outnumber the lines they come from, so nothing is joined to them afterwards."""
    together = products_bought_together(build(spark, [("o", p, None, None, None) for p in "abc"]))
    assert together._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate [a")
    assert together.count() == 3
