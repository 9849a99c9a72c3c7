"""Gold layer: customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys (see ``operators.keys``) and carry their
exact row count, which decides whether the fact's lookups may broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import match_key, prefer
from tidewater.operators.joins import lookup
from tidewater.operators.keys import Keyed, add_dense_key

BROADCAST_ROWS = 2_000_000  # keys of that many dimension rows take about 200 MB in each executor

CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
]
PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
    "end_date",
]
FACT_COLUMNS = [
    "order_number",
    "customer_key",
    "product_key",
    "order_date",
    "ship_date",
    "due_date",
    "sales",
    "quantity",
    "price",
]


def customers_unkeyed(
    customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame
) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country.

    Customer numbers match ignoring case and trailing spaces; a number held by
    several ERP rows repeats the customer once per row.
    """
    e = erp_customers.select("cid", "bdate", "gen")
    loc = erp_locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = lookup(customers, e, match_key("cst_key"), match_key("cid"))
    joined = lookup(joined, loc, match_key("cst_key"), match_key("_loc_cid"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(
    customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame
) -> Keyed:
    """Customer dimension keyed 1..N in customer id order."""
    rows = customers_unkeyed(customers, erp_customers, erp_locations)
    order = [F.col("customer_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS[2:]
    ]
    keyed = add_dense_key(rows, "customer_key", order, label="dim-customers")
    return Keyed(keyed.df.select(*CUSTOMER_COLUMNS), keyed.rows)


def products_unkeyed(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select("id", "cat", "subcat", "maintenance")
    joined = lookup(current, cats, match_key("cat_id"), match_key("id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Keyed:
    """Product dimension keyed 1..N by start date, then product number
    (upper-cased, trailing spaces removed, code-point order)."""
    rows = products_unkeyed(products, categories)
    order = [
        F.col("start_date").asc_nulls_first(),
        match_key("product_number").asc_nulls_first(),
    ] + [F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS[1:]]
    keyed = add_dense_key(rows, "product_key", order, label="dim-products")
    return Keyed(keyed.df.select(*PRODUCT_COLUMNS), keyed.rows)


@dataclass
class Gold:
    dim_customers: Keyed
    dim_products: Keyed


def _unsorted(keys: DataFrame, rows: int) -> DataFrame:
    """Keys of a dimension, marked so that the sales lines, many times as many, are never
    sorted to meet them: up to ``BROADCAST_ROWS`` are sent to every executor, and more
    are dealt out by key and held in memory one partition at a time."""
    return keys.hint("broadcast" if rows <= BROADCAST_ROWS else "shuffle_hash")


def sales_with_keys(
    sales: DataFrame,
    dim_c: Keyed,
    dim_p: Keyed,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
) -> DataFrame:
    """Silver sales lines with surrogate keys and optional dimension attributes.

    Both lookups are left joins: an unmatched line keeps NULL keys and NULL
    attributes, and a line matching several dimension rows repeats per match.
    Attributes ride along the key lookup, so reports need no second join.
    """
    dc = dim_c.df.select(F.col("customer_id").alias("_customer_id"), "customer_key", *customer_attrs)
    dp = dim_p.df.select(
        F.col("product_number").alias("_product_number"), "product_key", *product_attrs
    )
    dc = dc if customer_attrs else _unsorted(dc, dim_c.rows)
    dp = dp if product_attrs else _unsorted(dp, dim_p.rows)
    line = ["sls_ord_num", "sls_cust_id", "sls_prd_key"]
    s = lookup(sales, dc, F.col("sls_cust_id"), F.col("_customer_id"), line).drop("_customer_id")
    return lookup(s, dp, match_key("sls_prd_key"), match_key("_product_number"), line).drop("_product_number")


def fact_columns() -> list[F.Column]:
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]


def fact_sales(
    sales: DataFrame,
    dim_c: Keyed,
    dim_p: Keyed,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
) -> DataFrame:
    """Sales fact: one row per silver line and dimension match.

    Extra dimension attributes, when asked for, follow the nine fact columns.
    """
    keyed = sales_with_keys(sales, dim_c, dim_p, customer_attrs, product_attrs)
    return keyed.select(*fact_columns(), *customer_attrs, *product_attrs)
