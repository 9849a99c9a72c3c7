"""Layer loads: landed files to bronze, bronze to silver, silver to gold, and
the whole warehouse refresh.

Every table write goes through ``Warehouse.replace`` (full replacement into a
new folder, previous version readable until it succeeds, one audit row per
write). A failed table is recorded and the load goes on with the others, then
raises once all were tried.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.keys import Keyed
from tidewater.operators.scratch import materialize
from tidewater.plans import gold, gold_views, quality, reports, silver
from tidewater.plans.warehouse import Build
from tidewater.sources import landing
from tidewater.sources.csv_folder import read_lines
from tidewater.sources.schemas import SOURCES
from tidewater.sources.store import Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
AUDIT_COLUMNS = ("dwh_create_date", "dwh_update_date")
SILVER_TABLES = (
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_erp_customers",
    "silver_erp_locations",
    "silver_erp_categories",
)
SPLIT_TABLES = ("silver_customers", "silver_products")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
MAX_PARALLEL_WRITES = 6


class LoadError(RuntimeError):
    """Raised after a load recorded one or more failed tables."""


def load_bronze(wh: Warehouse, lines: DataFrame, max_bad_lines: int = landing.MAX_BAD_LINES) -> DataFrame:
    """Load the latest landing of every landed file into the six bronze tables.

    Lines are parsed once and staged partitioned by source, so each table
    reads only its own source's lines. Bad lines go to ``rejected_lines``;
    files with more than ``max_bad_lines`` bad lines are refused whole.
    Returns one summary row per source, all six included.
    """
    spark = lines.sparkSession
    try:
        staged = _stage_by_source(landing.parse_lines(landing.pick_landing(lines, "latest")))
    except Exception as exc:
        for spec in SOURCES:
            wh.record_failure(BRONZE, spec.table, f"lines not read: {exc}")
        raise
    verdicts = landing.file_verdicts(staged, max_bad_lines)
    refused = verdicts.filter(F.col("refused")).select("file_name", "landed_at")

    rejected = staged.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "source", "reason", "landed_at"
    )
    writes = {"rejected_lines": rejected}
    for spec in SOURCES:
        rows = landing.typed_rows(staged, spec).join(refused, ["file_name", "landed_at"], "left_anti")
        writes[spec.table] = rows.select(*spec.columns)
    results = _replace_all(wh, BRONZE, writes)
    failures = [r for r in results.values() if r.status != "ok"]
    loaded: dict[str, int | None] = {spec.stem: results[spec.table].rows for spec in SOURCES}

    # one row per source reaches the driver: at most seven rows
    per_source = {
        row["source"]: row
        for row in verdicts.groupBy("source")
        .agg(
            F.count_if(F.col("refused")).alias("files_refused"),
            F.sum("bad_lines").alias("rows_rejected"),
        )
        .collect()
    }
    # counted from the lines as they landed: a file may hold no data line
    landed = lines.groupBy(landing.source_of(F.col("file_name")).alias("source")).agg(F.count_distinct("file_name").alias("files"))
    files_of = {row["source"]: row["files"] for row in landed.collect()}
    summary = []
    for spec in SOURCES:
        row = per_source.get(spec.stem)
        files = int(files_of.get(spec.stem, 0))
        refused_n = int(row["files_refused"]) if row else 0
        rejected_n = int(row["rows_rejected"] or 0) if row else 0
        status = "ok" if refused_n == 0 else "partial"
        summary.append((spec.stem, files, refused_n, loaded.get(spec.stem), rejected_n, status))
    if failures:
        raise LoadError(f"bronze load failed for {[f.table for f in failures]}")
    schema = T.StructType(
        [
            T.StructField("source", T.StringType(), False),
            T.StructField("files", T.LongType(), False),
            T.StructField("files_refused", T.LongType(), False),
            T.StructField("rows_loaded", T.LongType(), True),
            T.StructField("rows_rejected", T.LongType(), False),
            T.StructField("status", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(summary, schema)


def load_csv_folder(wh: Warehouse, folder: str, max_bad_lines: int = landing.MAX_BAD_LINES) -> DataFrame:
    """Load the six bronze tables from a folder of delivered CSV files.

    Returns the lines that were read, as ``load_bronze`` takes them.
    """
    lines = materialize(read_lines(wh.spark, folder), "delivered")
    load_bronze(wh, lines, max_bad_lines)
    return lines


def _replace_all(wh: Warehouse, layer: str, tables: Mapping[str, DataFrame]) -> dict:
    """Replace several independent tables at once, one Spark job per table.

    Spark runs jobs submitted from several threads side by side, which keeps
    the cluster busy while small tables are written.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_PARALLEL_WRITES))) as pool:
        futures = {
            name: pool.submit(wh.replace, df, layer, name, raise_on_error=False) for name, df in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _stage_by_source(parsed: DataFrame) -> DataFrame:
    return materialize(parsed, "bronze-staging", partition_by=("source",))


def with_audit(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add the load time of the run and an empty update time."""
    return df.withColumns(
        {
            "dwh_create_date": F.lit(loaded_at).cast(T.TimestampNTZType()),
            "dwh_update_date": F.lit(None).cast(T.TimestampNTZType()),
        }
    )


def load_silver(
    wh: Warehouse,
    bronze: Mapping[str, DataFrame],
    as_of: dt.date = silver.DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the six silver tables from ``bronze``; one summary row per table.

    Rows set aside for over-long values are written to ``<table>_rejects``.
    """
    spark = next(iter(bronze.values())).sparkSession
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    b = Build(bronze, as_of)
    builds = {
        "silver_customers": ("crm_cust_info", lambda: b.customers_split),
        "silver_products": ("crm_prd_info", lambda: b.products_split),
        "silver_sales": ("crm_sales_details", lambda: b.silver_sales),
        "silver_erp_customers": ("erp_cust_az12", lambda: b.silver_erp_customers),
        "silver_erp_locations": ("erp_loc_a101", lambda: b.silver_erp_locations),
        "silver_erp_categories": ("erp_px_cat_g1v2", lambda: b.silver_erp_categories),
    }

    def one(name: str, source: str, make) -> tuple:
        # Everything that can fail runs inside an audited write, rejects first: a failed table keeps its contents.
        def part(field: str) -> DataFrame:
            built = make()
            return with_audit(getattr(built, field) if isinstance(built, silver.Split) else built, loaded_at)

        rejected = 0
        if name in SPLIT_TABLES:
            rejects = wh.replace(lambda: part("rejects"), SILVER, f"{name}_rejects", raise_on_error=False)
            if rejects.status != "ok":
                wh.record_failure(SILVER, name, f"rejects not written: {rejects.error}")
                return (name, 0, 0, 0, "failed")
            rejected = rejects.rows or 0
        r = wh.replace(lambda: part("rows"), SILVER, name, raise_on_error=False)
        rows_in = bronze[source].count() if r.status == "ok" else 0
        return (name, rows_in, r.rows or 0, rejected, r.status)

    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_WRITES) as pool:
        futures = [pool.submit(one, name, source, make) for name, (source, make) in builds.items()]
        summary = [f.result() for f in futures]
    failures = [row[0] for row in summary if row[4] != "ok"]
    if failures:
        raise LoadError(f"silver load failed for {failures}")
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("rows_in", T.LongType(), False),
            T.StructField("rows_written", T.LongType(), False),
            T.StructField("rows_rejected", T.LongType(), False),
            T.StructField("status", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(summary, schema)


def stored_silver(wh: Warehouse) -> dict[str, DataFrame]:
    """The silver tables as written, without their audit columns."""
    return {t: wh.table(SILVER, t).drop(*AUDIT_COLUMNS) for t in SILVER_TABLES}


def publish_gold_tables(wh: Warehouse) -> DataFrame:
    """Store the dimensions and the fact built from them; all three change together."""
    spark = wh.spark
    s = stored_silver(wh)
    stored = lambda r: Keyed(spark.read.parquet(r.location), r.rows)
    done = wh.replace_together(GOLD, {
        "dim_customers": lambda _: gold.dim_customers(s["silver_customers"], s["silver_erp_customers"], s["silver_erp_locations"]).df,
        "dim_products": lambda _: gold.dim_products(s["silver_products"], s["silver_erp_categories"]).df,
        "fact_sales": lambda r: gold.fact_sales(s["silver_sales"], stored(r["dim_customers"]), stored(r["dim_products"])),
    })
    counts = [(r.table, r.rows) for r in done.values()]
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), True)]
    )
    return spark.createDataFrame(counts, schema)


def publish_reports(wh: Warehouse) -> DataFrame:
    """Store the customer report and the monthly sales report of the stored gold
    tables; both change together. One summary row per table."""
    fact, customers = wh.table(GOLD, "fact_sales"), wh.table(GOLD, "dim_customers")
    done = wh.replace_together(GOLD, {
        "report_customers": lambda _: reports.customer_report(customers, fact),
        "report_sales_monthly": lambda _: reports.sales_by_month(Build({}, stored={"fact_sales": fact})),
    })
    total = lambda c: F.sum(c).cast("bigint").alias(c)
    sums = [wh.spark.read.parquet(r.location).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), total("lines"), total("total_sales")) for name, r in done.items()]
    return sums[0].unionByName(sums[1])


def store_customer_versions(wh: Warehouse, bronze_customers: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Store the customer history as a silver table, and its over-long versions
    beside it; returns the stored history without audit columns."""
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    split = silver.customer_versions(bronze_customers)
    wh.replace(with_audit(split.rejects, loaded_at), SILVER, "silver_customer_versions_rejects")
    wh.replace(with_audit(split.rows, loaded_at), SILVER, "silver_customer_versions")
    return wh.table(SILVER, "silver_customer_versions").drop(*AUDIT_COLUMNS)


def publish_gold_views(wh: Warehouse) -> DataFrame:
    """Define the three gold views over the silver tables; rows are computed at read time."""
    spark = wh.spark
    for t in SILVER_TABLES:
        wh.table(SILVER, t)  # make sure a reopened warehouse has them registered
    names = {"silver": wh.namespace(SILVER), "gold": wh.namespace(GOLD)}
    wh.define_view(GOLD, "dim_customers", gold_views.DIM_CUSTOMERS_VIEW.format(**names))
    wh.define_view(GOLD, "dim_products", gold_views.DIM_PRODUCTS_VIEW.format(**names))
    wh.define_view(GOLD, "fact_sales", gold_views.FACT_SALES_VIEW.format(**names))
    counts = [(v, spark.table(wh.name(GOLD, v)).count()) for v in GOLD_TABLES]
    schema = T.StructType(
        [T.StructField("view_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)


def stored_build(
    wh: Warehouse,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    bronze: Mapping[str, DataFrame] | None = None,
) -> Build:
    """A ``Build`` over the stored silver and gold tables, and the stored
    bronze tables unless ``bronze`` gives them."""
    if bronze is None:
        bronze = {s.table: wh.table(BRONZE, s.table) for s in SOURCES}
    stored: dict[str, object] = dict(stored_silver(wh))
    dc = wh.table(GOLD, "dim_customers")
    dp = wh.table(GOLD, "dim_products")
    stored["dim_customers"] = Keyed(dc, dc.count())
    stored["dim_products"] = Keyed(dp, dp.count())
    stored["fact_sales"] = wh.table(GOLD, "fact_sales")
    return Build(bronze, as_of, stored)


def warehouse_refresh(wh: Warehouse, lines: DataFrame, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Bronze from landed files, silver, gold tables, then the quality report.

    Each stage starts only if the one before it succeeded; every stage fully
    replaces its tables, so a run restarted from scratch ends the same.
    """
    load_bronze(wh, lines)
    bronze = {s.table: wh.table(BRONZE, s.table) for s in SOURCES}
    load_silver(wh, bronze, as_of)
    publish_gold_tables(wh)
    report = quality.quality_report(stored_build(wh, as_of))
    return materialize(report, "quality-report")
