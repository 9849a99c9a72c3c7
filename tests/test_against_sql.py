"""Each job's result equals the same rules written in plain SQL, on the normal
tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidewater import entry_points as ep
from tidewater.plans import customer_reports, operations, product_reports
from tidewater.plans import warehouse_sql as sql
from tidewater.sources import landing_sql

CASES = [
    (ep.silver_customers, sql.SILVER_CUSTOMERS_SQL),
    (ep.silver_products, sql.SILVER_PRODUCTS_SQL),
    (ep.silver_sales, sql.SILVER_SALES_SQL),
    (ep.silver_erp_customers, sql.SILVER_ERP_CUSTOMERS_SQL),
    (ep.silver_erp_locations, sql.SILVER_ERP_LOCATIONS_SQL),
    (ep.silver_erp_categories, sql.SILVER_ERP_CATEGORIES_SQL),
    (ep.dim_customers, sql.DIM_CUSTOMERS_SQL),
    (ep.dim_products, sql.DIM_PRODUCTS_SQL),
    (ep.fact_sales, sql.FACT_SALES_SQL),
    (ep.check_primary_key, sql.CHECK_PRIMARY_KEY_SQL),
    (ep.check_unique_key, sql.CHECK_UNIQUE_KEY_SQL),
    (ep.profile_domain, sql.PROFILE_DOMAIN_SQL),
    (ep.check_whitespace, sql.CHECK_WHITESPACE_SQL),
    (ep.check_non_negative, sql.CHECK_NON_NEGATIVE_SQL),
    (ep.check_date_order, sql.CHECK_DATE_ORDER_SQL),
    (ep.check_int_dates, sql.CHECK_INT_DATES_SQL),
    (ep.check_measure_identity, sql.CHECK_MEASURE_IDENTITY_SQL),
    (ep.check_date_range, sql.CHECK_DATE_RANGE_SQL),
    (ep.check_referential_integrity, sql.CHECK_REFERENTIAL_INTEGRITY_SQL),
    (ep.check_gold_rules, sql.CHECK_GOLD_RULES_SQL),
    (ep.check_product_categories, sql.CHECK_PRODUCT_CATEGORIES_SQL),
    (ep.check_fanout_keys, sql.CHECK_FANOUT_KEYS_SQL),
    (ep.check_declared_lengths, sql.CHECK_DECLARED_LENGTHS_SQL),
    (ep.unmatched_sales_keys, sql.UNMATCHED_SALES_KEYS_SQL),
    (ep.sales_by_month, sql.SALES_BY_MONTH_SQL),
    (ep.sales_by_country, sql.SALES_BY_COUNTRY_SQL),
    (ep.sales_by_category, sql.SALES_BY_CATEGORY_SQL),
    (ep.sales_by_product_line, sql.SALES_BY_PRODUCT_LINE_SQL),
    (ep.sales_by_gender_marital, sql.SALES_BY_GENDER_MARITAL_SQL),
    (ep.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (ep.top_products, sql.TOP_PRODUCTS_SQL),
    (ep.top_customers, sql.TOP_CUSTOMERS_SQL),
    (ep.new_customers_by_month, sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    (ep.shipping_lead_times, sql.SHIPPING_LEAD_TIMES_SQL),
    (ep.running_monthly_sales, sql.RUNNING_MONTHLY_SALES_SQL),
    (ep.first_order_cohorts, sql.FIRST_ORDER_COHORTS_SQL),
    (ep.repeat_customers_by_country, sql.REPEAT_CUSTOMERS_BY_COUNTRY_SQL),
    (ep.order_totals, sql.ORDER_TOTALS_SQL),
    (ep.product_cost_history, sql.PRODUCT_COST_HISTORY_SQL),
    (ep.basket_size_distribution, sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (ep.customer_country_coverage, sql.CUSTOMER_COUNTRY_COVERAGE_SQL),
    (ep.sales_rollup, sql.SALES_ROLLUP_SQL),
    (ep.customer_versions, sql.CUSTOMER_VERSIONS_SQL),
    (ep.sales_reconciliation, sql.SALES_RECONCILIATION_SQL),
    (ep.publish_reports, sql.PUBLISH_REPORTS_SQL),
    (ep.product_margins, product_reports.PRODUCT_MARGINS_SQL),
    (ep.products_bought_together, product_reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (ep.customer_rfm_scores, customer_reports.CUSTOMER_RFM_SCORES_SQL),
    (ep.durable_keys, landing_sql.DURABLE_KEYS_SQL),
    (ep.load_history, operations.LOAD_HISTORY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, query):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck_for(folder), query)


def test_fact_without_broadcast(spark, sf_small):
    """With every join shuffled, the fact is the same and reads the sales once."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = ep.fact_sales(spark, sf_small)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert len([line for line in plan.splitlines() if "FileScan" in line and "sls_ord_num" in line]) == 1
        assert_same_rows(fact, duck_for(sf_small), sql.FACT_SALES_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
