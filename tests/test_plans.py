"""Physical plans stay inside the JVM, keep big tables off single tasks, and
push column pruning and filters into the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest

from tidewater import entry_points as ep
from tidewater.plans import gold
from tidewater.plans.warehouse import Build

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def whole_table_gathers(df) -> list[str]:
    """Single-partition exchanges fed by anything but partial aggregates or a
    top-n: those would move a whole table into one task."""
    lines = [ln for ln in plan_of(df, "simple").splitlines() if ln.strip()]
    bad = []
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            small = ("partial_" in child and "Aggregate" in child) or "TakeOrderedAndProject" in child
            small = small or "Limit" in child
            if not small:
                bad.append(child)
    return bad


@pytest.mark.parametrize(
    "job",
    [
        ep.silver_customers,
        ep.silver_products,
        ep.silver_sales,
        ep.fact_sales,
        ep.quality_report,
        ep.sales_by_country,
        ep.sales_rollup,
        ep.first_order_cohorts,
        ep.csv_rejects,
        ep.check_gold_rules,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_and_no_single_task_exchange(spark, sf_small, job):
    df = job(spark, sf_small)
    text = plan_of(df)
    assert not any(node in text for node in PYTHON_NODES)
    assert whole_table_gathers(df) == []


def test_dimension_rows_are_range_partitioned_not_gathered(spark, sf_small):
    b = Build.from_folder(spark, sf_small)
    rows = gold.customers_unkeyed(b.silver_customers, b.silver_erp_customers, b.silver_erp_locations)
    keyed = gold.dim_customers(b.silver_customers, b.silver_erp_customers, b.silver_erp_locations)
    assert whole_table_gathers(rows) == []
    assert whole_table_gathers(keyed.df) == []


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_of(ep.sales_by_month(spark, sf_small))
    sales_scan = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "sls_ord_num" in s]
    assert sales_scan, text
    assert all("sls_ship_dt" not in s and "sls_due_dt" not in s for s in sales_scan)


def test_filters_reach_the_scan(spark, sf_small):
    text = plan_of(ep.silver_customers(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(cst_id\)", text)


@pytest.mark.parametrize("limit, join", [(2_000_000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_fact_never_sorts_the_sales_lines(spark, sf_small, monkeypatch, limit, join):
    b = Build.from_folder(spark, sf_small)
    expected = Counter(b.fact_sales().collect())
    # as with dimensions that are larger than Spark broadcasts by itself
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(gold, "BROADCAST_ROWS", limit)
    try:
        fact = gold.fact_sales(b.silver_sales, b.dim_customers, b.dim_products)
        joins = re.findall(r"\w+Join(?= )", plan_of(fact, "simple"))
        assert joins[:2] == [join, join]
        assert Counter(fact.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
