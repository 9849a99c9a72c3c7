"""Layer loads, the quality report and the incremental jobs equal their
plain-SQL restatement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidewater import entry_points as ep
from tidewater.plans import layers_sql
from tidewater.streaming import incremental_sql

CASES = [
    (ep.quality_report, layers_sql.QUALITY_REPORT_SQL),
    (ep.load_bronze, layers_sql.LOAD_BRONZE_SQL),
    (ep.load_silver, layers_sql.LOAD_SILVER_SQL),
    (ep.publish_gold_tables, layers_sql.PUBLISH_GOLD_TABLES_SQL),
    (ep.publish_gold_views, layers_sql.PUBLISH_GOLD_VIEWS_SQL),
    (ep.warehouse_refresh, layers_sql.WAREHOUSE_REFRESH_SQL),
    (ep.landing_stream_ingest, incremental_sql.LANDING_STREAM_INGEST_SQL),
    (ep.landed_sales_daily_totals, incremental_sql.LANDED_SALES_DAILY_TOTALS_SQL),
    (ep.incremental_customers, incremental_sql.INCREMENTAL_CUSTOMERS_SQL),
    (ep.incremental_fact_sales, incremental_sql.INCREMENTAL_FACT_SALES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, data_root, folder_name, job, query):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck_for(folder), query)
