"""Silver layer: the six cleaned source tables.

Each build is a pure function from bronze DataFrames to a silver DataFrame.
Builds that can meet values longer than their declared length return the
rows to write and the rows set aside separately.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    decode,
    int_to_date,
    match_key,
    null_if_after,
    remove_chars,
    repair_amount,
    repair_price,
    split_key,
    standardize,
    strip_prefix,
    trim_spaces,
)
from tidewater.operators.dedup import keep_latest
from tidewater.operators.versions import close_intervals

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Code tables of the source systems: code (after trimming and upper-casing) -> label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Standard value -> spellings (after trimming and upper-casing) that mean it.
ERP_GENDER = {"Female": ["F"], "Male": ["M"]}
COUNTRY = {"United States": ["USA", "US", "UNITED STATES"], "Germany": ["DE", "GERMANY"]}
UNKNOWN = "n/a"
CUSTOMER_LENGTHS = {"cst_key": 15, "cst_firstname": 20, "cst_lastname": 20}


@dataclass
class Split:
    """Rows to write and rows set aside because a value is longer than declared."""

    rows: DataFrame
    rejects: DataFrame


def _too_long(limits: dict[str, int]) -> F.Column:
    cond = F.lit(False)
    for name, n in limits.items():
        cond = cond | F.coalesce(F.length(F.col(name)) > n, F.lit(False))
    return cond


def _split_by_length(df: DataFrame, limits: dict[str, int]) -> Split:
    bad = _too_long(limits)
    return Split(df.filter(~bad), df.filter(bad))


def customers(bronze: DataFrame) -> Split:
    """Latest cleaned row per CRM customer id.

    Rows without an id are dropped; per id the row with the latest create
    date wins (NULL dates lose). Names are trimmed and the marital status and
    gender codes decoded. A winning row with an over-long key or name is set
    aside and its customer left out; an older version never takes its place.
    """
    latest = keep_latest(bronze.filter(F.col("cst_id").isNotNull()), ["cst_id"], ["cst_create_date"])
    return _split_by_length(latest.select(*_clean_customer(), "cst_create_date"), CUSTOMER_LENGTHS)


def _clean_customer() -> list[F.Column]:
    return [
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER, UNKNOWN).alias("cst_gndr"),
    ]


def customer_versions(bronze: DataFrame) -> Split:
    """Every version of every CRM customer with the dates it was valid.

    A version is a customer id and create date; of several rows with both, the one
    with the greatest cleaned values is kept. It ends the day before the next
    begins. Over-long versions are set aside after that, so the others keep their dates.
    """
    known = bronze.where("cst_id is not null").select(*_clean_customer(), F.col("cst_create_date").alias("start_date"))
    # One row for each customer and date, so even a customer with very many rows has few to order.
    versions = known.groupBy("cst_id", "start_date").agg(F.max(F.struct(*known.columns[1:6])).alias("kept"))
    following = F.lead("start_date").over(Window.partitionBy("cst_id").orderBy(F.col("start_date").asc_nulls_first()))
    dated = versions.withColumn("end_date", F.date_sub(following, 1)).select("cst_id", "kept.*", "start_date", "end_date")
    return _split_by_length(dated, CUSTOMER_LENGTHS)


def products(bronze: DataFrame) -> Split:
    """Product versions with split keys, decoded line and derived validity.

    The trimmed product key yields the category id (first five characters,
    ``-`` as ``_``) and the product number (from the seventh character). A
    version ends the day before the next version of the same product starts;
    versions of one product share their key ignoring case and trailing spaces.
    The end date sent by the source is ignored. Versions with an over-long
    name are set aside after the intervals are derived.
    """
    cat_id, number = split_key("prd_key")
    shaped = bronze.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        cat_id.alias("cat_id"),
        number.alias("sls_prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, UNKNOWN).alias("prd_line"),
        "prd_start_dt",
        match_key("prd_key").alias("_product"),
    )
    versioned = close_intervals(
        shaped, F.col("_product"), start="prd_start_dt", tie_break=["prd_id"], end="prd_end_dt"
    ).drop("_product")
    return _split_by_length(versioned, {"prd_nm": 50})


def sales(bronze: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Every order line with real dates and repaired amount and price.

    A pure projection: no line is dropped and nothing is shuffled. ``extra``
    adds columns computed from the bronze line in the same pass.
    """
    more = [c.alias(name) for name, c in (extra or {}).items()]
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        *more,
    )


def erp_customers(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics with a joinable customer number.

    One ``NAS`` prefix (any case) is removed from the id, birth dates after
    ``as_of`` become NULL and gender is normalised; other gender values pass
    through unchanged.
    """
    return bronze.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        standardize("gen", ERP_GENDER, UNKNOWN, trim_rest=False).alias("gen"),
    )


def erp_locations(bronze: DataFrame) -> DataFrame:
    """ERP countries with dashes removed from the id and names standardised."""
    return bronze.select(
        remove_chars("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY, UNKNOWN, trim_rest=True).alias("cntry"),
    )


def erp_categories(bronze: DataFrame) -> DataFrame:
    """The product category master, unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance")


__all__ = [
    "DEFAULT_AS_OF",
    "Split",
    "customers",
    "products",
    "sales",
    "erp_customers",
    "erp_locations",
    "erp_categories",
]
