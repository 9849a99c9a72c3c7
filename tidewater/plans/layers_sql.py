"""Results of the layer loads restated in plain SQL (DuckDB dialect) over the
source tables registered as views, for the tests."""

from __future__ import annotations

from tidewater.plans.warehouse_sql import (
    LOAD_SILVER_SQL,
    PUBLISH_GOLD_TABLES_SQL,
    PUBLISH_GOLD_VIEWS_SQL,
    QUALITY_REPORT_SQL,
    warehouse_refresh_sql,
)
from tidewater.sources.landing_sql import LOAD_BRONZE_SQL, bronze_from_landing_ctes

WAREHOUSE_REFRESH_SQL = warehouse_refresh_sql(bronze_from_landing_ctes())

__all__ = [
    "LOAD_BRONZE_SQL",
    "LOAD_SILVER_SQL",
    "PUBLISH_GOLD_TABLES_SQL",
    "PUBLISH_GOLD_VIEWS_SQL",
    "QUALITY_REPORT_SQL",
    "WAREHOUSE_REFRESH_SQL",
]
