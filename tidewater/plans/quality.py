"""The warehouse's data-quality checks wired to its tables, and the report
that runs them all.

Every check returns offending rows. ``quality_report`` counts them per check
and table in a single Spark job and lists every pair, passing ones included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import match_key
from tidewater.operators import checks
from tidewater.plans import silver
from tidewater.plans.warehouse import Build
from tidewater.sources.schemas import SOURCES

OLDEST_BIRTH_DATE = dt.date(1924, 1, 1)
INT_DATE_LOW = 19000101
INT_DATE_HIGH = 20500101


def check_primary_key(b: Build) -> DataFrame:
    """Customer and product ids, in silver and in bronze, that are NULL or repeated."""
    return (
        checks.key_violations(b.silver_customers, "cst_id", "silver_customers")
        .unionByName(checks.key_violations(b.silver_products, "prd_id", "silver_products"))
        .unionByName(checks.key_violations(b.bronze["crm_cust_info"], "cst_id", "crm_cust_info"))
        .unionByName(checks.key_violations(b.bronze["crm_prd_info"], "prd_id", "crm_prd_info"))
    )


def check_unique_key(b: Build) -> DataFrame:
    """Surrogate keys of the two dimensions held by more than one row."""
    return checks.duplicate_keys(b.dim_customers.df, "customer_key", "dim_customers").unionByName(
        checks.duplicate_keys(b.dim_products.df, "product_key", "dim_products")
    )


def profile_domain(b: Build) -> DataFrame:
    """Distinct values with counts of the coded and standardised silver columns."""
    parts = [
        checks.distinct_value_counts(b.silver_customers, ["cst_marital_status", "cst_gndr"], "silver_customers"),
        checks.distinct_value_counts(b.silver_products, ["prd_line"], "silver_products"),
        checks.distinct_value_counts(b.silver_erp_customers, ["gen"], "silver_erp_customers"),
        checks.distinct_value_counts(b.silver_erp_locations, ["cntry"], "silver_erp_locations"),
        checks.distinct_value_counts(b.silver_erp_categories, ["maintenance"], "silver_erp_categories"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_whitespace(b: Build) -> DataFrame:
    """Silver values with a leading or trailing space where values should be clean."""
    return (
        checks.untrimmed_values(b.silver_customers, ["cst_key"], "silver_customers")
        .unionByName(checks.untrimmed_values(b.silver_products, ["prd_nm"], "silver_products"))
        .unionByName(
            checks.untrimmed_values(
                b.silver_erp_categories, ["cat", "subcat", "maintenance"], "silver_erp_categories"
            )
        )
    )


def check_non_negative(b: Build) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    return checks.below_minimum(b.silver_products, "prd_cost", 0)


def check_date_order(b: Build) -> DataFrame:
    """Versions ending before they start; lines ordered after shipping or due date."""
    products = checks.date_order_violations(
        b.silver_products,
        {"start_after_end": ("prd_start_dt", "prd_end_dt")},
        "silver_products",
        F.col("prd_id"),
    )
    sales = checks.date_order_violations(
        b.silver_sales,
        {
            "order_after_ship": ("sls_order_dt", "sls_ship_dt"),
            "order_after_due": ("sls_order_dt", "sls_due_dt"),
        },
        "silver_sales",
        F.col("sls_ord_num"),
    )
    return products.unionByName(sales)


def check_int_dates(b: Build) -> DataFrame:
    """Raw integer sales dates that cannot be a yyyyMMdd date in the accepted range."""
    return checks.int_date_violations(
        b.bronze["crm_sales_details"],
        ["sls_order_dt", "sls_ship_dt", "sls_due_dt"],
        INT_DATE_LOW,
        INT_DATE_HIGH,
    )


def check_measure_identity(b: Build) -> DataFrame:
    """Distinct silver (sales, quantity, price) triples breaking sales = quantity * price."""
    return checks.measure_violations(b.silver_sales, "sls_sales", "sls_quantity", "sls_price")


def check_date_range(b: Build) -> DataFrame:
    """Distinct silver birth dates before 1924-01-01 or after the run date."""
    return checks.out_of_range_dates(b.silver_erp_customers, "bdate", OLDEST_BIRTH_DATE, b.as_of)


def check_referential_integrity(b: Build, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows whose customer or product key is NULL or matches no dimension row."""
    fact = fact if fact is not None else b.fact_sales()
    return checks.missing_references(
        fact,
        [
            ("customer_key", b.dim_customers.df, "customer_key"),
            ("product_key", b.dim_products.df, "product_key"),
        ],
    )


def check_gold_rules(b: Build, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows breaking the gold rules (missing keys, measures, date order)."""
    return checks.gold_rule_violations(fact if fact is not None else b.fact_sales())


def check_product_categories(b: Build) -> DataFrame:
    """Category ids of silver products that the category master lacks."""
    p = b.silver_products
    cats = b.silver_erp_categories.select(match_key("id").alias("_id")).distinct()
    unmatched = p.join(cats, match_key(p["cat_id"]) == cats["_id"], "left_anti")
    current = F.when(F.col("prd_end_dt").isNull(), F.col("sls_prd_key"))
    return unmatched.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("sls_prd_key").alias("products"),
        F.count_distinct(current).alias("current_products"),
    )


def check_fanout_keys(b: Build) -> DataFrame:
    """ERP join keys held by several rows, grouped the way the gold joins match."""

    def fanout(df: DataFrame, key: str, table_name: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in df.columns])
        grouped = (
            df.filter(F.col(key).isNotNull())
            .groupBy(match_key(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("distinct_rows"))
        )
        return grouped.filter(F.col("row_count") > 1).select(
            F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows"
        )

    return (
        fanout(b.silver_erp_customers, "cid", "silver_erp_customers")
        .unionByName(fanout(b.silver_erp_locations, "cid", "silver_erp_locations"))
        .unionByName(fanout(b.silver_erp_categories, "id", "silver_erp_categories"))
    )


def check_declared_lengths(b: Build) -> DataFrame:
    """Bronze string values longer than their declared length."""
    out = None
    for spec in SOURCES:
        limits = {f.name: f.max_length for f in spec.fields if f.max_length is not None}
        part = checks.over_length_values(b.bronze[spec.table], limits, spec.table)
        out = part if out is None else out.unionByName(part)
    return out


# (check, table) pairs of the quality report, in report order.
REPORT_PAIRS = [
    ("check_primary_key", "silver_customers"),
    ("check_primary_key", "silver_products"),
    ("check_unique_key", "dim_customers"),
    ("check_unique_key", "dim_products"),
    ("check_whitespace", "silver_customers"),
    ("check_whitespace", "silver_products"),
    ("check_whitespace", "silver_erp_categories"),
    ("check_non_negative", "silver_products"),
    ("check_date_order", "silver_products"),
    ("check_date_order", "silver_sales"),
    ("check_int_dates", "crm_sales_details"),
    ("check_measure_identity", "silver_sales"),
    ("check_date_range", "silver_erp_customers"),
    ("check_referential_integrity", "fact_sales"),
    ("check_gold_rules", "fact_sales"),
]


def _flag(cond: F.Column) -> F.Column:
    """1 when ``cond`` holds, else 0 (a NULL condition does not hold)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _untrimmed(cols: list[str]) -> F.Column:
    """Number of the given columns whose value starts or ends with a space."""
    total = F.lit(0)
    for c in cols:
        total = total + _flag(F.col(c).startswith(" ") | F.col(c).endswith(" "))
    return total


def _keyed_counts(df: DataFrame, key: str, row_flags: dict[str, F.Column]) -> DataFrame:
    """One row: offending key groups (NULL or repeated) and the sum of each row flag.

    The rows are grouped once by the key, combining counts on the map side;
    row flags are summed within the groups and then overall.
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(name) for name, f in row_flags.items()]
    )
    return per_key.agg(
        F.count_if(F.col("_k").isNull() | (F.col("_n") > 1)).alias("_key"),
        *[F.sum(name).alias(name) for name in row_flags],
    )


def _unpivot(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, table_name, violations) rows."""
    entries = [
        F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.col(col).cast("bigint").alias("violations"))
        for col, (check, table) in mapping.items()
    ]
    return df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def quality_report(b: Build, fact: DataFrame | None = None) -> DataFrame:
    """Violation count and pass/fail for every (check, table) pair.

    Each table is read once: its row rules are summed as flags in one
    aggregation (grouped by its key where a key rule applies), and the
    results are unpivoted into one row per (check, table). The counts equal
    the number of rows each check returns.
    """
    spark = b.silver_sales.sparkSession
    fact = fact if fact is not None else b.fact_sales()

    customers = _keyed_counts(b.silver_customers, "cst_id", {"ws": _untrimmed(["cst_key"])})
    products = _keyed_counts(
        b.silver_products,
        "prd_id",
        {
            "ws": _untrimmed(["prd_nm"]),
            "neg": _flag(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
            "order": _flag(F.col("prd_start_dt") > F.col("prd_end_dt")),
        },
    )
    dim_c = _keyed_counts(b.dim_customers.df.filter(F.col("customer_key").isNotNull()), "customer_key", {})
    dim_p = _keyed_counts(b.dim_products.df.filter(F.col("product_key").isNotNull()), "product_key", {})
    categories = b.silver_erp_categories.agg(F.sum(_untrimmed(["cat", "subcat", "maintenance"])).alias("ws"))

    # bronze and silver sales lines: one pass when silver is derived from
    # bronze here, since silver is a projection of bronze
    raw = b.bronze["crm_sales_details"]
    int_bad = F.lit(0)
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        v = F.col(c)
        bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > INT_DATE_HIGH) | (v < INT_DATE_LOW)
        int_bad = int_bad + _flag(bad)
    order_bad = _flag(F.col("sls_order_dt") > F.col("sls_ship_dt")) + _flag(
        F.col("sls_order_dt") > F.col("sls_due_dt")
    )
    measure = F.when(
        _measure_bad("sls_sales", "sls_quantity", "sls_price"),
        F.struct("sls_sales", "sls_quantity", "sls_price"),
    )
    silver_aggs = [F.sum(order_bad).alias("order"), F.count_distinct(measure).alias("measure")]
    if "silver_sales" in b.stored:
        sales = b.silver_sales.agg(*silver_aggs).crossJoin(raw.agg(F.sum(int_bad).alias("int_dates")))
    else:
        lines = silver.sales(raw, extra={"_int_bad": int_bad})
        sales = lines.agg(F.sum("_int_bad").alias("int_dates"), *silver_aggs)

    erp = b.silver_erp_customers
    bd = F.col("bdate")
    erp_dates = erp.agg(
        F.count_distinct(F.when((bd < F.lit(OLDEST_BIRTH_DATE)) | (bd > F.lit(b.as_of)), bd)).alias("range")
    )

    # the fact once: its reference flag and its broken gold rules in one pass
    flagged = checks.with_reference_flag(
        fact,
        [
            ("customer_key", b.dim_customers.df, "customer_key"),
            ("product_key", b.dim_products.df, "product_key"),
        ],
    )
    broken = F.lit(0)
    for cond in checks.gold_rule_conditions().values():
        broken = broken + _flag(cond)
    fact_counts = flagged.agg(F.count_if(F.col("_missing")).alias("ri"), F.sum(broken).alias("rules"))

    parts = [
        _unpivot(customers, {"_key": ("check_primary_key", "silver_customers"), "ws": ("check_whitespace", "silver_customers")}),
        _unpivot(
            products,
            {
                "_key": ("check_primary_key", "silver_products"),
                "ws": ("check_whitespace", "silver_products"),
                "neg": ("check_non_negative", "silver_products"),
                "order": ("check_date_order", "silver_products"),
            },
        ),
        _unpivot(dim_c, {"_key": ("check_unique_key", "dim_customers")}),
        _unpivot(dim_p, {"_key": ("check_unique_key", "dim_products")}),
        _unpivot(categories, {"ws": ("check_whitespace", "silver_erp_categories")}),
        _unpivot(
            sales,
            {
                "int_dates": ("check_int_dates", "crm_sales_details"),
                "order": ("check_date_order", "silver_sales"),
                "measure": ("check_measure_identity", "silver_sales"),
            },
        ),
        _unpivot(erp_dates, {"range": ("check_date_range", "silver_erp_customers")}),
        _unpivot(
            fact_counts,
            {"ri": ("check_referential_integrity", "fact_sales"), "rules": ("check_gold_rules", "fact_sales")},
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    schema = T.StructType(
        [T.StructField("check_name", T.StringType(), False), T.StructField("table_name", T.StringType(), False)]
    )
    pairs = spark.createDataFrame(REPORT_PAIRS, schema)
    # both sides have one row per pair: a fixed, tiny table
    return pairs.join(F.broadcast(union), ["check_name", "table_name"], "left").select(
        "check_name",
        "table_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )


def _measure_bad(total: str, quantity: str, price: str) -> F.Column:
    t, q, p = (F.col(total).cast("long"), F.col(quantity).cast("long"), F.col(price).cast("long"))
    return t.isNull() | q.isNull() | p.isNull() | (t <= 0) | (q <= 0) | (p <= 0) | (t != q * p)


def unmatched_sales_keys(b: Build) -> DataFrame:
    """Customer ids and product numbers of silver sales that match no dimension row,
    with their line counts and sales amounts."""
    ids = b.dim_customers.df.select(F.col("customer_id").alias("key")).distinct()
    numbers = b.dim_products.df.select(match_key("product_number").alias("key")).distinct()

    def unmatched(kind: str, column: str, key: F.Column, known: DataFrame) -> DataFrame:
        # summed per key first, so only distinct keys are joined
        sums = b.silver_sales.groupBy(column).agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("bigint").alias("total_sales"))
        return sums.withColumn("key", key).join(known, "key", "left_anti").select(
            F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key_value"), "lines", "total_sales"
        )

    customers = unmatched("customer", "sls_cust_id", F.col("sls_cust_id"), ids)
    return customers.unionByName(unmatched("product", "sls_prd_key", match_key("sls_prd_key"), numbers))
