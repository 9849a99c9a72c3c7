"""Each cleansing and modelling rule applied on its own to its whole source
table, with input and output side by side.

These jobs let a data team review what one rule does to a load (how many
codes fall back to ``n/a``, which keys lose a prefix, which dates are
dropped) without running the whole layer. Each reads the full table it
applies to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    decode,
    match_key,
    int_to_date,
    null_if_after,
    prefer,
    remove_chars,
    repair_amount,
    repair_price,
    split_key,
    standardize,
    strip_prefix,
    trim_spaces,
)
from tidewater.operators.dedup import keep_latest
from tidewater.operators.joins import lookup
from tidewater.operators.versions import close_intervals
from tidewater.plans import gold, silver
from tidewater.plans.layers import with_audit
from tidewater.plans.warehouse import Build
from tidewater.sources.schemas import SOURCES, SourceSpec


def drop_null_keys(b: Build) -> DataFrame:
    """CRM customer rows that have an id (rows without one cannot be loaded)."""
    return b.bronze["crm_cust_info"].filter(F.col("cst_id").isNotNull())


def trim_strings(b: Build) -> DataFrame:
    """Customer names before and after trimming spaces."""
    c = b.bronze["crm_cust_info"]
    return c.select(
        "cst_id",
        "cst_firstname",
        "cst_lastname",
        trim_spaces("cst_firstname").alias("firstname_trimmed"),
        trim_spaces("cst_lastname").alias("lastname_trimmed"),
    )


def decode_marital_status(b: Build) -> DataFrame:
    c = b.bronze["crm_cust_info"]
    return c.select("cst_id", "cst_marital_status", decode("cst_marital_status", silver.MARITAL_STATUS).alias("decoded"))


def decode_gender(b: Build) -> DataFrame:
    c = b.bronze["crm_cust_info"]
    return c.select("cst_id", "cst_gndr", decode("cst_gndr", silver.CRM_GENDER).alias("decoded"))


def decode_product_line(b: Build) -> DataFrame:
    p = b.bronze["crm_prd_info"]
    return p.select("prd_id", "prd_line", decode("prd_line", silver.PRODUCT_LINE).alias("decoded"))


def split_composite_key(b: Build) -> DataFrame:
    p = b.bronze["crm_prd_info"]
    cat_id, number = split_key("prd_key")
    return p.select("prd_id", "prd_key", cat_id.alias("cat_id"), number.alias("sls_prd_key"))


def fill_null_cost(b: Build) -> DataFrame:
    p = b.bronze["crm_prd_info"]
    return p.select("prd_id", "prd_cost", F.coalesce("prd_cost", F.lit(0)).cast("int").alias("filled"))


def int_to_dates(b: Build) -> DataFrame:
    """The three integer sales dates and the dates they spell (NULL when not real)."""
    s = b.bronze["crm_sales_details"]
    return s.select(
        "sls_ord_num",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        int_to_date("sls_order_dt").alias("order_date"),
        int_to_date("sls_ship_dt").alias("ship_date"),
        int_to_date("sls_due_dt").alias("due_date"),
    )


def repair_sales(b: Build) -> DataFrame:
    s = b.bronze["crm_sales_details"]
    return s.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("repaired_sales"),
    )


def repair_prices(b: Build) -> DataFrame:
    s = b.bronze["crm_sales_details"]
    return s.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("repaired_price"),
    )


def strip_key_prefix(b: Build) -> DataFrame:
    e = b.bronze["erp_cust_az12"]
    return e.select("cid", strip_prefix("cid", "NAS").alias("stripped"))


def null_future_dates(b: Build) -> DataFrame:
    e = b.bronze["erp_cust_az12"]
    return e.select("cid", "bdate", null_if_after("bdate", b.as_of).alias("cleaned"))


def normalize_gender(b: Build) -> DataFrame:
    e = b.bronze["erp_cust_az12"]
    return e.select("cid", "gen", standardize("gen", silver.ERP_GENDER, silver.UNKNOWN).alias("normalized"))


def strip_key_separators(b: Build) -> DataFrame:
    loc = b.bronze["erp_loc_a101"]
    return loc.select("cid", remove_chars("cid", "-").alias("stripped"))


def normalize_country(b: Build) -> DataFrame:
    loc = b.bronze["erp_loc_a101"]
    return loc.select(
        "cid", "cntry", standardize("cntry", silver.COUNTRY, silver.UNKNOWN, trim_rest=True).alias("normalized")
    )


def source_precedence(b: Build) -> DataFrame:
    """CRM and ERP gender of each customer row and the gender the dimension keeps."""
    e = b.silver_erp_customers.select("cid", "gen")
    joined = lookup(b.silver_customers, e, match_key("cst_key"), match_key("cid"))
    return joined.select(
        "cst_id",
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        prefer("cst_gndr", "gen").alias("gender"),
    )


def current_versions(b: Build) -> DataFrame:
    """Silver product versions that are current (no end date)."""
    return b.silver_products.filter(F.col("prd_end_dt").isNull())


def business_rename(b: Build) -> DataFrame:
    """Silver sales lines under their business names, natural keys kept."""
    s = b.silver_sales
    return s.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def enrich_customers(b: Build) -> DataFrame:
    """Silver customers with ERP birth date, gender and country, before keys."""
    return gold.customers_unkeyed(b.silver_customers, b.silver_erp_customers, b.silver_erp_locations)


def enrich_products(b: Build) -> DataFrame:
    """Current products with category attributes, before keys."""
    return gold.products_unkeyed(b.silver_products, b.silver_erp_categories)


def dedup_latest(b: Build) -> DataFrame:
    """The latest raw CRM row per customer id, before any cleaning."""
    c = b.bronze["crm_cust_info"].filter(F.col("cst_id").isNotNull())
    return keep_latest(c, ["cst_id"], ["cst_create_date"])


def derive_end_dates(b: Build) -> DataFrame:
    """Raw product versions with the source end date and the derived one."""
    p = b.bronze["crm_prd_info"].select(
        "prd_id", "prd_key", "prd_start_dt", F.col("prd_end_dt").alias("source_end_dt"), match_key("prd_key").alias("_g")
    )
    derived = close_intervals(p, F.col("_g"), start="prd_start_dt", tie_break=["prd_id"], end="derived_end_dt")
    return derived.drop("_g")


def surrogate_keys(b: Build) -> DataFrame:
    """Surrogate keys of both dimensions with the natural key they stand for."""
    c = b.dim_customers.df.select(
        F.lit("dim_customers").alias("table_name"),
        F.col("customer_key").alias("surrogate_key"),
        F.col("customer_id").cast("string").alias("natural_key"),
    )
    p = b.dim_products.df.select(
        F.lit("dim_products").alias("table_name"),
        F.col("product_key").alias("surrogate_key"),
        F.col("product_number").alias("natural_key"),
    )
    return c.unionByName(p)


def _typed(df: DataFrame, spec: SourceSpec) -> DataFrame:
    cols = []
    for f in spec.fields:
        c = F.col(f.name).try_cast(f.spark_type) if f.name in df.columns else F.lit(None).cast(f.spark_type)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _misfit(df: DataFrame, spec: SourceSpec) -> F.Column:
    """Whether a row has a value of the wrong type or beyond its declared length."""
    bad = F.lit(False)
    for f in spec.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            bad = bad | (c.isNotNull() & c.try_cast(f.spark_type).isNull())
            if f.max_length is not None:
                bad = bad | F.coalesce(F.length(c.cast("string")) > f.max_length, F.lit(False))
    return bad


def conform(df: DataFrame, spec: SourceSpec) -> silver.Split:
    """Fit rows to a source's declared columns and types. Rows with a value that
    doesn't fit its type, or a string longer than declared, are set aside as they
    came. Missing columns come as typed NULLs."""
    bad = _misfit(df, spec)
    return silver.Split(_typed(df.filter(~bad), spec), df.filter(bad))


def schema_contract(b: Build) -> DataFrame:
    """Per bronze table: rows, rows that fit the declared schema, rows set aside."""
    out = None
    for spec in SOURCES:
        bad = _misfit(b.bronze[spec.table], spec)
        part = b.bronze[spec.table].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(~bad).alias("conforming"),
            F.count_if(bad).alias("set_aside"),
        ).select(F.lit(spec.table).alias("table_name"), "row_count", "conforming", "set_aside")
        out = part if out is None else out.unionByName(part)
    return out


AUDIT_STAMP = dt.datetime(2026, 1, 1, 0, 0, 0)


SILVER_TABLES = (
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_erp_customers",
    "silver_erp_locations",
    "silver_erp_categories",
)


def stacked(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all tables with their table's name; columns that a table
    doesn't have are NULL."""
    named = [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def audit_columns(b: Build) -> DataFrame:
    """The rows of all silver tables with the two audit columns, stamped with a fixed load time."""
    return with_audit(stacked({name: getattr(b, name) for name in SILVER_TABLES}), AUDIT_STAMP)
