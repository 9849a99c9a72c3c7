"""Analytics over the star schema and the silver tables.

Reports that need a dimension attribute take it along the fact's own key
lookup (``Build.fact_sales(customer_attrs=..., product_attrs=...)``) rather
than joining the finished fact back to the dimension, which saves a shuffle
of the fact. All aggregations are partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import month_start
from tidewater.plans import silver
from tidewater.plans.warehouse import Build
from tidewater.sources.schemas import SOURCES

TOP_N = 10
HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error, exact in its small-count modes
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def _total(c: str) -> F.Column:
    return F.sum(F.col(c)).cast("bigint")


def sales_by_month(b: Build) -> DataFrame:
    """Lines, orders, customers, amount and units per order month."""
    f = b.fact_sales()
    return f.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        _total("sales").alias("total_sales"),
        _total("quantity").alias("total_quantity"),
    )


def sales_by_country(b: Build) -> DataFrame:
    """Lines, customers, orders and amount per customer country."""
    f = b.fact_sales(customer_attrs=["country"])
    return f.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _total("sales").alias("total_sales"),
    )


def sales_by_category(b: Build) -> DataFrame:
    """Lines, products, amount and units per product category and subcategory."""
    f = b.fact_sales(product_attrs=["category", "subcategory"])
    return f.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        _total("sales").alias("total_sales"),
        _total("quantity").alias("total_quantity"),
    )


def sales_by_product_line(b: Build) -> DataFrame:
    """Lines, amount and mean unit price per decoded product line."""
    f = b.fact_sales(product_attrs=["product_line"])
    return f.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
        F.avg("price").cast("double").alias("avg_price"),
    )


def sales_by_gender_marital(b: Build) -> DataFrame:
    """Customers, lines and amount per customer gender and marital status."""
    f = b.fact_sales(customer_attrs=["gender", "marital_status"])
    return f.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
    )


def customer_order_summary(b: Build) -> DataFrame:
    """Orders, lines, amount and first and last order date per buying customer."""
    f = b.fact_sales(customer_attrs=["customer_id"]).filter(F.col("customer_key").isNotNull())
    return f.groupBy("customer_key", "customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def sales_reconciliation(b: Build) -> DataFrame:
    """Per order year, lines and amounts as extracted, after repair and in the fact.

    The extract and its repair are counted in one pass. The fact has more lines
    than both where a line matches several dimension rows, and never fewer.
    """
    lines = silver.sales(b.bronze["crm_sales_details"], {"extracted": F.col("sls_sales")})
    loaded = lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("bronze_lines"),
        _total("extracted").alias("bronze_sales"),
        F.count_if(~F.col("extracted").eqNullSafe(F.col("sls_sales"))).alias("repaired_lines"),
        _total("sls_sales").alias("silver_sales"),
    )
    fact = b.fact_sales().groupBy(F.year("order_date").alias("fact_year")).agg(
        F.count(F.lit(1)).alias("fact_lines"), _total("sales").alias("fact_sales")
    )
    return loaded.join(fact, F.col("order_year").eqNullSafe(F.col("fact_year")), "left").drop("fact_year")


def customer_report(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer of the dimension with orders, lines, amount and first and
    last order date; without sales, no orders and lines and the rest NULL."""
    bought = fact.where("customer_key is not null").groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return customers.join(bought, "customer_key", "left").fillna(0, ["orders", "lines"])


def _ranked(df: DataFrame, key: str) -> DataFrame:
    """The ``TOP_N`` rows by total_sales descending, then ``key``, numbered 1..n.

    ``orderBy`` + ``limit`` plans as a per-partition top-n followed by a merge
    of at most n rows per partition; the numbering window then sees n rows.
    """
    top = df.orderBy(F.col("total_sales").desc(), F.col(key).asc()).limit(TOP_N)
    w = Window.orderBy(F.col("total_sales").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_products(b: Build) -> DataFrame:
    """The ten products with the highest sales amount."""
    f = b.fact_sales(product_attrs=["product_number", "product_name"]).filter(
        F.col("product_key").isNotNull()
    )
    per = f.groupBy("product_key", "product_number", "product_name").agg(
        F.coalesce(_total("sales"), F.lit(0)).alias("total_sales"),
        F.coalesce(_total("quantity"), F.lit(0)).alias("quantity"),
    )
    return _ranked(per, "product_key").select(
        "rank", "product_key", "product_number", "product_name", "total_sales", "quantity"
    )


def top_customers(b: Build) -> DataFrame:
    """The ten customers with the highest sales amount."""
    f = b.fact_sales(customer_attrs=["customer_id", "country"]).filter(F.col("customer_key").isNotNull())
    per = f.groupBy("customer_key", "customer_id", "country").agg(
        F.coalesce(_total("sales"), F.lit(0)).alias("total_sales"),
        F.count_distinct("order_number").alias("orders"),
    )
    return _ranked(per, "customer_key").select(
        "rank", "customer_key", "customer_id", "country", "total_sales", "orders"
    )


def new_customers_by_month(b: Build) -> DataFrame:
    """Distinct customers per month of their CRM create date."""
    d = b.dim_customers.df
    return d.groupBy(month_start("create_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("new_customers")
    )


def shipping_lead_times(b: Build) -> DataFrame:
    """Mean days to ship and to due date, and late or early shipments, per order month."""
    f = b.fact_sales().filter(F.col("order_date").isNotNull())
    return f.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.datediff("ship_date", "order_date")).cast("double").alias("avg_ship_days"),
        F.avg(F.datediff("due_date", "order_date")).cast("double").alias("avg_due_days"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("shipped_after_due"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("shipped_before_order"),
    )


def running_monthly_sales(b: Build) -> DataFrame:
    """Monthly amount and the running total since the start of its calendar year.

    The window runs over the monthly totals, one row per month, partitioned by
    year.
    """
    f = b.fact_sales().filter(F.col("order_date").isNotNull())
    monthly = f.groupBy(month_start("order_date").alias("month")).agg(
        F.coalesce(_total("sales"), F.lit(0)).alias("month_sales")
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("year_to_date", F.sum("month_sales").over(ytd).cast("bigint"))


def first_order_cohorts(b: Build) -> DataFrame:
    """Active customers per first-order cohort and months since the first order.

    The fact is first reduced to distinct (customer, month) pairs, so the
    cohort window per customer holds at most one row per month.
    """
    f = b.fact_sales().filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    active = f.select("customer_key", month_start("order_date").alias("month")).distinct()
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counted = cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = counted.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size")
    )
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size"
    )


def repeat_customers_by_country(b: Build) -> DataFrame:
    """Buyers, repeat buyers (two or more orders) and their share per country."""
    f = b.fact_sales(customer_attrs=["country"]).filter(F.col("customer_key").isNotNull())
    buyers = f.groupBy("customer_key", "country").agg(F.count_distinct("order_number").alias("orders"))
    return buyers.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def order_totals(b: Build) -> DataFrame:
    """Lines, amount, units, order date and customers per order number."""
    f = b.fact_sales()
    return f.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
        _total("quantity").alias("total_quantity"),
        F.min("order_date").alias("order_date"),
        F.count_distinct("customer_key").alias("customer_keys"),
    )


def product_cost_history(b: Build) -> DataFrame:
    """Versions and the move of unit cost from first to current version per product.

    Versions are ordered by start date then version id, NULL first; a struct
    of those fields orders the same way, so first and last cost come from
    ``min_by``/``max_by`` in one map-side-combined aggregation.
    """
    p = b.silver_products
    order = F.struct("prd_start_dt", "prd_id", "prd_cost")
    agg = p.groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("prd_cost", order).alias("first_cost"),
        F.max_by("prd_cost", order).alias("current_cost"),
        F.min("prd_cost").alias("min_cost"),
        F.max("prd_cost").alias("max_cost"),
    )
    return agg.withColumn(
        "cost_change", (F.col("current_cost").cast("bigint") - F.col("first_cost").cast("bigint"))
    )


def basket_size_distribution(b: Build) -> DataFrame:
    """Number of orders per line count, and their share of all orders."""
    per_order = b.fact_sales().groupBy("order_number").agg(F.count(F.lit(1)).alias("lines_per_order"))
    dist = per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    # one row per distinct basket size: a tiny table, so an unpartitioned window is fine
    total = F.sum("orders").over(Window.partitionBy())
    return dist.withColumn("share", (F.col("orders") / total).cast("double"))


def customer_country_coverage(b: Build) -> DataFrame:
    """How completely customers match ERP demographics and locations, per country."""
    d = b.dim_customers.df
    return d.groupBy("country").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count("birth_date").alias("with_birth_date"),
        F.count_if(F.col("gender") == F.lit("n/a")).alias("gender_unknown"),
    )


LEVELS = {0: "year_country_category", 1: "year_country", 3: "year", 7: "all"}


def sales_rollup(b: Build) -> DataFrame:
    """Amount by order year, country and category with all rollup subtotals."""
    f = b.fact_sales(customer_attrs=["country"], product_attrs=["category"]).withColumn(
        "order_year", F.year("order_date")
    )
    rolled = f.rollup("order_year", "country", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        _total("sales").alias("total_sales"),
        F.grouping_id().alias("_gid"),
    )
    level = None
    for gid, name in LEVELS.items():
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return rolled.select(
        level.alias("level"),
        F.col("order_year").cast("int").alias("order_year"),
        "country",
        "category",
        "lines",
        "total_sales",
    )


def _approx_distinct(c: F.Column) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def approx_distinct_customers_by_month(b: Build) -> DataFrame:
    """Exact lines and approximate distinct customers per order month.

    A fixed-size HyperLogLog sketch per month replaces the shuffle of every
    distinct (month, customer) pair that an exact count needs.
    """
    s = b.silver_sales
    return s.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _approx_distinct(F.col("sls_cust_id")).alias("customers_approx"),
    )


def approx_sales_quantiles(b: Build) -> DataFrame:
    """Approximate median and 90th percentile of line amount per category."""
    f = b.fact_sales(product_attrs=["category"]).filter(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9], QUANTILE_ACCURACY)
    return f.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category",
        "lines",
        F.col("_q")[0].cast("double").alias("median_sales"),
        F.col("_q")[1].cast("double").alias("p90_sales"),
    )


def approx_column_profile(b: Build) -> DataFrame:
    """Row count, NULL count and approximate distinct count of every bronze column.

    One aggregation pass per table computes all its columns at once.
    """
    out = None
    for spec in SOURCES:
        df = b.bronze[spec.table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(spec.fields):
            c = F.col(f.name)
            if f.dtype == "date":
                value = F.unix_date(c)
            elif f.dtype == "string":
                # the sketch skips empty strings; a fixed first character keeps them
                # countable and keeps distinct values distinct
                value = F.concat(F.lit("#"), c)
            else:
                value = c
            aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            aggs.append(_approx_distinct(value).alias(f"_d{i}"))
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("ordinal"),
                        F.lit(f.name).alias("column_name"),
                        F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_d{i}").alias("distinct_approx"),
                    )
                    for i, f in enumerate(spec.fields)
                ]
            )
        )
        part = wide.select(F.lit(spec.table).alias("table_name"), F.col("_rows").alias("row_count"), rows.alias("_c")).select(
            "table_name",
            "_c.column_name",
            "row_count",
            "_c.nulls",
            F.col("_c.distinct_approx").cast("bigint").alias("distinct_approx"),
        )
        out = part if out is None else out.unionByName(part)
    return out
