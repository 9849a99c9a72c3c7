"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for
from tidewater import entry_points as ep
from tidewater.plans.warehouse_sql import with_layers


def _within(approx: int, exact: int) -> bool:
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_customers_by_month(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = dict(
        ((m, (n, c)) for m, n, c in duck_for(folder).execute(with_layers("""
            SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(*), count(DISTINCT sls_cust_id)
            FROM silver_sales GROUP BY 1""")).fetchall())
    )
    got = {r.month: (r.lines, r.customers_approx) for r in ep.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (lines, approx) in got.items():
        assert lines == exact[month][0]
        assert _within(approx, exact[month][1]), (month, approx, exact[month][1])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_column_profile(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck_for(folder)
    rows = ep.approx_column_profile(spark, folder).collect()
    assert len(rows) == 7 + 7 + 9 + 3 + 2 + 4
    for r in rows:
        n, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}"
        ).fetchone()
        assert (r.row_count, r.nulls) == (n, nulls)
        assert _within(r.distinct_approx, distinct), (r.table_name, r.column_name, r.distinct_approx, distinct)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sales_quantiles(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck_for(folder)
    values: dict = {}
    for category, sales in con.execute(
        with_layers("SELECT category, sales FROM fact_wide WHERE sales IS NOT NULL", gold=True)
    ).fetchall():
        values.setdefault(category, []).append(sales)
    got = ep.approx_sales_quantiles(spark, folder).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        group = sorted(values[r.category])
        assert r.lines == len(group)
        for q, v in ((0.5, r.median_sales), (0.9, r.p90_sales)):
            assert v in group
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            target = q * len(group)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(group))
