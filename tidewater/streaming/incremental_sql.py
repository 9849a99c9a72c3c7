"""The incremental jobs' final results restated in plain SQL (DuckDB dialect)
over the source tables registered as views; the tests compare them with the
streaming jobs run to the end of the landed data."""

from __future__ import annotations

from tidewater.plans.warehouse_sql import incremental_customers_sql, incremental_fact_sql
from tidewater.sources.landing_sql import (
    LANDED_CUSTOMER_ROWS_SQL,
    LANDED_SALES_DAILY_TOTALS_SQL,
    LANDED_SALES_ROWS_SQL,
    LANDING_STREAM_INGEST_SQL,
)

INCREMENTAL_CUSTOMERS_SQL = incremental_customers_sql(LANDED_CUSTOMER_ROWS_SQL)
INCREMENTAL_FACT_SALES_SQL = incremental_fact_sql(LANDED_SALES_ROWS_SQL)

__all__ = [
    "INCREMENTAL_CUSTOMERS_SQL",
    "INCREMENTAL_FACT_SALES_SQL",
    "LANDED_SALES_DAILY_TOTALS_SQL",
    "LANDING_STREAM_INGEST_SQL",
]
