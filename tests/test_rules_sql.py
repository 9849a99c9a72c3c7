"""Single-rule jobs equal their plain-SQL restatement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidewater import entry_points as ep
from tidewater.plans import rules_sql as sql

CASES = [
    (ep.drop_null_keys, sql.DROP_NULL_KEYS_SQL),
    (ep.trim_strings, sql.TRIM_STRINGS_SQL),
    (ep.decode_marital_status, sql.DECODE_MARITAL_STATUS_SQL),
    (ep.decode_gender, sql.DECODE_GENDER_SQL),
    (ep.decode_product_line, sql.DECODE_PRODUCT_LINE_SQL),
    (ep.split_composite_key, sql.SPLIT_COMPOSITE_KEY_SQL),
    (ep.fill_null_cost, sql.FILL_NULL_COST_SQL),
    (ep.int_to_date, sql.INT_TO_DATE_SQL),
    (ep.repair_sales, sql.REPAIR_SALES_SQL),
    (ep.repair_price, sql.REPAIR_PRICE_SQL),
    (ep.strip_key_prefix, sql.STRIP_KEY_PREFIX_SQL),
    (ep.null_future_dates, sql.NULL_FUTURE_DATES_SQL),
    (ep.normalize_gender, sql.NORMALIZE_GENDER_SQL),
    (ep.strip_key_separators, sql.STRIP_KEY_SEPARATORS_SQL),
    (ep.normalize_country, sql.NORMALIZE_COUNTRY_SQL),
    (ep.source_precedence, sql.SOURCE_PRECEDENCE_SQL),
    (ep.current_versions, sql.CURRENT_VERSIONS_SQL),
    (ep.business_rename, sql.BUSINESS_RENAME_SQL),
    (ep.enrich_customers, sql.ENRICH_CUSTOMERS_SQL),
    (ep.enrich_products, sql.ENRICH_PRODUCTS_SQL),
    (ep.dedup_latest, sql.DEDUP_LATEST_SQL),
    (ep.derive_end_dates, sql.DERIVE_END_DATES_SQL),
    (ep.surrogate_keys, sql.SURROGATE_KEYS_SQL),
    (ep.schema_contract, sql.SCHEMA_CONTRACT_SQL),
    (ep.audit_columns, sql.AUDIT_COLUMNS_SQL),
    (ep.surrogate_lookup, sql.SURROGATE_LOOKUP_SQL),
    (ep.full_refresh, sql.FULL_REFRESH_SQL),
    (ep.schema_replace, sql.SCHEMA_REPLACE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_matches_sql(spark, data_root, folder_name, job, query):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck_for(folder), query)


@pytest.mark.parametrize("job", [ep.full_refresh, ep.audit_columns])
def test_rows_of_every_silver_table(spark, data_root, job):
    got = {r.table_name: r["count"] for r in job(spark, f"{data_root}/sf0.01").groupBy("table_name").count().collect()}
    built = ep.load_silver(spark, f"{data_root}/sf0.01").collect()
    assert got == {r[0]: r[2] for r in built} and got["silver_sales"] > got["silver_erp_categories"]
