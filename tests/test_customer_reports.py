"""Duplicate customers and demand forecasts against plain Python, over made-up rows
and the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tidewater import entry_points as ep
from tidewater.operators.groups import linked_groups
from tidewater.plans.customer_reports import customer_rfm_scores, duplicate_customers
from tidewater.plans.product_reports import demand_forecast
from tidewater.plans.warehouse import Build

CUSTOMERS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(links, ids):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_linked_groups(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)]
    rng.shuffle(links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    got = dict(tuple(r) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == plain_groups([p for p in links if p[0] != p[1]], linked)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_duplicate_customers(spark):
    rng = random.Random(5)
    name = lambda: rng.choice(["", None, *("".join(rng.choices("abBé", k=rng.randint(1, 3))) for _ in range(9))])
    people = [(i, f"K{i}", name(), name(), None, None, dt.date(2024, 1, 1)) for i in range(300)]
    births = [(f"nask{i} ", rng.choice([None, dt.date(1980, 1, 1), dt.date(1990, 1, 1), dt.date(1970, 1, 1)]), None) for i in [*range(300), *range(0, 300, 3)]]
    dates = defaultdict(set)
    for key, day, _ in births:
        dates[int(key[4:])] |= {day} - {None}
    full = {p[0]: f"{p[2]} {p[3]}".upper() for p in people if p[2] and p[3]}
    links = [(a, b) for a in full for b in full if a < b and dates[a] & dates[b] and one_apart(full[a], full[b])]
    top = plain_groups(links, full)
    sizes = defaultdict(int)
    for group in top.values():
        sizes[group] += 1
    erp = spark.createDataFrame(births, "cid string, bdate date, gen string")
    rows = duplicate_customers(Build({"crm_cust_info": spark.createDataFrame(people + people[:50], CUSTOMERS), "erp_cust_az12": erp})).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, g, sizes[g]) for i, g in top.items() if sizes[g] > 1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_last_year(spark, data_root, folder_name):
    sales = ep.silver_sales(spark, f"{data_root}/{folder_name}").where("sls_prd_key is not null and sls_order_dt is not null")
    units, before = defaultdict(int), set()
    for r in sales.collect():
        product = r.sls_prd_key.rstrip(" ").upper()
        units[product, r.sls_order_dt.year, r.sls_order_dt.month] += r.sls_quantity or 0
        if r.sls_order_dt.year < 2025:
            before.add(product)
    rows = ep.demand_forecast(spark, f"{data_root}/{folder_name}").collect()
    assert {(r.product_number, r.month) for r in rows} == {(p, dt.date(2025, m, 1)) for p in before for m in range(1, 13)} and len(rows) == 12 * len(before)
    assert all(r.actual_units == units[r.product_number, 2025, r.month.month] and r.forecast_units >= 0 for r in rows)
    flat = {p: max(0, sum(units[p, 2024, m] for m in range(1, 13)) / 12) for p in before}
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error <= 1.01 * sum(abs(flat[r.product_number] - r.actual_units) for r in rows)


def test_later_sales_never_change_a_forecast(spark):
    """A product sold in each March only is forecast for March, whatever follows."""
    lines = [("a", dt.date(y, 3, 5), 12) for y in range(2020, 2025)] + [("b", dt.date(2024, 12, 1), -5)]
    later = [("A ", dt.date(2025, 1, 1), 500), ("new", dt.date(2025, 2, 1), 7)]
    table = lambda rows: Build({}, stored={"silver_sales": spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt date, sls_quantity int")})
    forecast = lambda rows: {(r.product_number, r.month.month): r.forecast_units for r in demand_forecast(table(rows)).collect()}
    assert forecast(lines) == forecast(lines + later) == {(p, m): 12.0 if (p, m) == ("A", 3) else 0.0 for p in "AB" for m in range(1, 13)}


def test_scores_are_told_by_their_smallest_values(spark):
    """Customers are compared with one row of limits, not joined to every value there is."""
    rng = random.Random(6)
    sales = [(rng.randrange(90), f"O{rng.randrange(300)}", dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(40)), rng.choice([None, 5, 5, 7, -3])) for _ in range(400)]
    sales += [(95, "P", dt.date(2025, 1, 9), None), (96, None, dt.date(2025, 1, 1), None)]
    bought = defaultdict(list)
    for customer, *line in sales:
        bought[customer].append(line)
    low = float("-inf")
    values = {c: (max(x[1] for x in v), len({x[0] for x in v} - {None}), sum(a) if (a := [x[2] for x in v if x[2] is not None]) else None) for c, v in bought.items()}
    score = lambda i, v: 1 + 5 * sum((low if w[i] is None else w[i]) < (low if v[i] is None else v[i]) for w in values.values()) // len(values)
    known = spark.createDataFrame([(i,) for i in range(100)], "cst_id long")
    stored = spark.createDataFrame(sales, "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int")
    scored = customer_rfm_scores(Build({"crm_cust_info": known}, stored={"silver_sales": stored}))
    assert sorted(tuple(r) for r in scored.collect()) == sorted((c, *v, *(score(i, v) for i in range(3))) for c, v in values.items())
    assert "<=>" not in scored._jdf.queryExecution().optimizedPlan().toString()
