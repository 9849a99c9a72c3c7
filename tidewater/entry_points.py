"""Named jobs: each takes a Spark session and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns the job's DataFrame.

These are the functions a scheduler or notebook calls. Each builds what it
needs from the bronze tables of that folder, so every job's work grows with
the data it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.scratch import scratch_path
from tidewater.plans import customer_reports, layers, operations, product_reports, quality, reports, rules
from tidewater.plans.silver import Split
from tidewater.plans.warehouse import Build
from tidewater.sources import landing
from tidewater.sources.bronze import read_all_bronze, read_table
from tidewater.sources.schemas import SALES
from tidewater.sources.store import Warehouse
from tidewater.streaming import incremental
from tidewater.streaming.durable_keys import durable_keys as extend_keys


def _build(spark: SparkSession, folder: str) -> Build:
    return Build.from_folder(spark, folder)


# silver -------------------------------------------------------------------
def _rejects_stored(spark: SparkSession, name: str, split: Split) -> DataFrame:
    """The rows to keep, after those set aside were written to their reject table."""
    new_warehouse(spark).replace(split.rejects, layers.SILVER, f"{name}_rejects")
    return split.rows


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _rejects_stored(spark, "silver_customers", _build(spark, folder).customers_split)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return _rejects_stored(spark, "silver_products", _build(spark, folder).products_split)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).silver_sales


def silver_erp_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).silver_erp_customers


def silver_erp_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).silver_erp_locations


def silver_erp_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).silver_erp_categories


# gold ---------------------------------------------------------------------
def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dim_customers.df


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dim_products.df


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).fact_sales()


# checks -------------------------------------------------------------------
def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(_build(spark, folder))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_key(_build(spark, folder))


def profile_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_domain(_build(spark, folder))


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_whitespace(_build(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(_build(spark, folder))


def check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_order(_build(spark, folder))


def check_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_int_dates(_build(spark, folder))


def check_measure_identity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_measure_identity(_build(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_range(_build(spark, folder))


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_referential_integrity(_build(spark, folder))


def check_gold_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_gold_rules(_build(spark, folder))


def check_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_product_categories(_build(spark, folder))


def check_fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_fanout_keys(_build(spark, folder))


def check_declared_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_declared_lengths(_build(spark, folder))


def unmatched_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_sales_keys(_build(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_build(spark, folder))


# reports ------------------------------------------------------------------
def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(_build(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_country(_build(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(_build(spark, folder))


def sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_product_line(_build(spark, folder))


def sales_by_gender_marital(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_gender_marital(_build(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(_build(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_build(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_build(spark, folder))


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_customers_by_month(_build(spark, folder))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_lead_times(_build(spark, folder))


def running_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_monthly_sales(_build(spark, folder))


def first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_order_cohorts(_build(spark, folder))


def repeat_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customers_by_country(_build(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(_build(spark, folder))


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_cost_history(_build(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_rollup(_build(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size_distribution(_build(spark, folder))


def customer_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_country_coverage(_build(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_build(spark, folder))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_sales_quantiles(_build(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_column_profile(_build(spark, folder))


# landed files -------------------------------------------------------------
def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_ingest(_landing(spark, folder), SALES)


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_rejects(_landing(spark, folder))


def landing_file_status(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_status(_landing(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.late_file_report(_landing(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.redelivered_files(_landing(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return operations.load_history(read_table(spark, folder, "load_log"))


def landed_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    lines = _landing(spark, folder).unionByName(read_table(spark, folder, "store_landing_lines"))
    return operations.landed_sales_by_store(lines)


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_reconciliation(_build(spark, folder))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    return product_reports.product_margins(_build(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return product_reports.products_bought_together(_build(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return product_reports.demand_forecast(_build(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.customer_rfm_scores(_build(spark, folder))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.duplicate_customers(_build(spark, folder))


# layer loads --------------------------------------------------------------
def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a new folder under the session's checkpoint directory,
    with its own catalog namespaces."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, scratch_path(spark, "warehouse"), prefix=f"w{tag}_")


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze(new_warehouse(spark), _landing(spark, folder))


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_silver(new_warehouse(spark), read_all_bronze(spark, folder))


def _silver_loaded(spark: SparkSession, folder: str) -> Warehouse:
    wh = new_warehouse(spark)
    layers.load_silver(wh, read_all_bronze(spark, folder))
    return wh


def publish_gold_tables(spark: SparkSession, folder: str) -> DataFrame:
    return layers.publish_gold_tables(_silver_loaded(spark, folder))


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    return layers.publish_gold_views(_silver_loaded(spark, folder))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    wh = _silver_loaded(spark, folder)
    layers.publish_gold_tables(wh)
    return layers.publish_reports(wh)


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return layers.store_customer_versions(new_warehouse(spark), read_all_bronze(spark, folder)["crm_cust_info"])


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every table load of two runs: the first load of a warehouse, and a later
    session that opens it again and refreshes its silver and gold tables."""
    first = new_warehouse(spark)
    layers.load_bronze(first, _landing(spark, folder))
    for wh in (first, Warehouse(spark, first.root, first.prefix)):
        layers.load_silver(wh, read_all_bronze(spark, folder))
        layers.publish_gold_tables(wh)
    return wh.audit()


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return layers.warehouse_refresh(new_warehouse(spark), _landing(spark, folder))


# streaming ------------------------------------------------------------------
def _landing_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/landing_lines*.parquet"


def landing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.landing_stream_ingest(spark, _landing_source(folder), scratch_path(spark, "stream"))


def landed_sales_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.landed_sales_daily_totals(spark, _landing_source(folder), scratch_path(spark, "stream"))


def incremental_customers(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_all_bronze(spark, folder)["crm_cust_info"]
    return incremental.incremental_customers(
        spark, bronze, _landing_source(folder), scratch_path(spark, "stream")
    )


def incremental_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.incremental_fact_sales(
        spark, read_all_bronze(spark, folder), _landing_source(folder), scratch_path(spark, "stream")
    )


def durable_keys(spark: SparkSession, folder: str) -> DataFrame:
    return extend_keys(spark, read_all_bronze(spark, folder), _landing(spark, folder), scratch_path(spark, "keys"))


# single rules over whole tables ----------------------------------------------
def _rule(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(rules, name)(_build(spark, folder))

    job.__name__ = name
    job.__doc__ = getattr(rules, name).__doc__
    return job


drop_null_keys = _rule("drop_null_keys")
trim_strings = _rule("trim_strings")
decode_marital_status = _rule("decode_marital_status")
decode_gender = _rule("decode_gender")
decode_product_line = _rule("decode_product_line")
split_composite_key = _rule("split_composite_key")
fill_null_cost = _rule("fill_null_cost")
int_to_date = _rule("int_to_dates")
repair_sales = _rule("repair_sales")
repair_price = _rule("repair_prices")
strip_key_prefix = _rule("strip_key_prefix")
null_future_dates = _rule("null_future_dates")
normalize_gender = _rule("normalize_gender")
strip_key_separators = _rule("strip_key_separators")
normalize_country = _rule("normalize_country")
source_precedence = _rule("source_precedence")
current_versions = _rule("current_versions")
business_rename = _rule("business_rename")
enrich_customers = _rule("enrich_customers")
enrich_products = _rule("enrich_products")
dedup_latest = _rule("dedup_latest")
derive_end_dates = _rule("derive_end_dates")
surrogate_keys = _rule("surrogate_keys")
schema_contract = _rule("schema_contract")
audit_columns = _rule("audit_columns")


def surrogate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's key lookup: silver sales lines with both surrogate keys."""
    return fact_sales(spark, folder)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every silver table twice in a new warehouse; each holds its rows once."""
    wh = new_warehouse(spark)
    b = _build(spark, folder)
    for _ in range(2):
        for name in rules.SILVER_TABLES:
            wh.replace(getattr(b, name), layers.SILVER, name)
    return rules.stacked({name: wh.table(layers.SILVER, name) for name in rules.SILVER_TABLES})


def schema_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a product table stored with its old shape (one raw key column)
    by the split-key shape, creating the layer on first use."""
    wh = new_warehouse(spark)
    b = _build(spark, folder)
    wh.replace(b.bronze["crm_prd_info"], layers.SILVER, "silver_products")
    wh.replace(b.silver_products, layers.SILVER, "silver_products")
    return wh.table(layers.SILVER, "silver_products")
