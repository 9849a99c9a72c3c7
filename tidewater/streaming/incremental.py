"""Incremental jobs fed by the landed-file stream.

* ``landing_stream_ingest`` - good rows of every landed sales file, once.
* ``landed_sales_daily_totals`` - daily totals kept as per-batch partial sums;
  a late file's batch adds to the dates it covers.
* ``incremental_customers`` - silver customers over the bronze rows plus the
  landed customer files, merged on read from per-batch latest-row deltas.
* ``incremental_fact_sales`` - a stored sales fact to which each run appends the
  lines of newly landed sales files.

Every per-batch output is written to a folder named after the batch id, so a
replayed batch replaces its own output and nothing is counted twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import int_to_date
from tidewater.operators.dedup import keep_latest
from tidewater.operators.keys import Keyed
from tidewater.plans import gold, silver
from tidewater.plans.warehouse import Build
from tidewater.sources.schemas import CUSTOMERS, SALES
from tidewater.sources.store import Warehouse
from tidewater.streaming.landing_stream import LandedFileIngest, _batch_dir


def _run(spark: SparkSession, source: str, state_root: str, spec, hooks=(), max_files_per_trigger=None):
    ingest = LandedFileIngest(spark, source, state_root, spec, hooks, max_files_per_trigger)
    ingest.run()
    return ingest


def landing_stream_ingest(
    spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Good rows of every landed sales file taken once at its first landing."""
    return _run(spark, source, state_root, SALES, max_files_per_trigger=max_files_per_trigger).rows()


def _daily_partials(accepted: DataFrame, batch_id: int, root: str) -> None:
    partial = accepted.groupBy("file_name", "landed_at", int_to_date("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
    )
    partial.write.mode("overwrite").parquet(_batch_dir(root, "daily", batch_id))


def landed_sales_daily_totals(
    spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines, amount and contributing files per order date over the landed sales.

    Batches keep sums per file and date, so a file that comes in several batches
    counts once and one that is refused late drops out.
    """
    ingest = _run(spark, source, state_root, SALES, [_daily_partials], max_files_per_trigger)
    return ingest.accepted("daily").groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.count_distinct("file_name").alias("files"),
    )


def _customer_delta(accepted: DataFrame, batch_id: int, root: str) -> None:
    rows = accepted.select("file_name", "landed_at", *CUSTOMERS.columns).filter(F.col("cst_id").isNotNull())
    keep_latest(rows, ["cst_id", "file_name", "landed_at"], ["cst_create_date"]).write.mode("overwrite").parquet(
        _batch_dir(root, "customer_delta", batch_id)
    )


def incremental_customers(
    spark: SparkSession,
    bronze_customers: DataFrame,
    source: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Silver customers over the bronze customer rows and every landed customer file.

    Each batch stores the latest row per customer and file. Since the latest-
    version rule is a maximum, applying it to the bronze rows together with all
    stored deltas gives the same table as applying it to every row. The silver
    table and its rejects are replaced in a warehouse under the state folder: the
    previous version stays readable until the new one is complete.
    """
    ingest = _run(spark, source, state_root, CUSTOMERS, [_customer_delta], max_files_per_trigger)
    deltas = ingest.accepted("customer_delta").select(*CUSTOMERS.columns)
    split = silver.customers(bronze_customers.select(*CUSTOMERS.columns).unionByName(deltas))
    tables = Warehouse(spark, ingest.root, prefix="incremental_")
    tables.replace(split.rejects, "silver", "silver_customers_rejects")
    return spark.read.parquet(tables.replace(split.rows, "silver", "silver_customers").location)


PARTS_SCHEMA = "version string, last_batch long, fact string, customers string, products string"


def content_version(tables: Mapping[str, DataFrame]) -> str:
    """A digest of the rows of all tables, whatever their order. Reads each table once."""
    digest = hashlib.sha256()
    for name, df in sorted(tables.items()):
        row = F.xxhash64(F.struct(*df.columns)).cast("decimal(20,0)")
        other = F.xxhash64(F.lit(1), F.struct(*df.columns)).cast("decimal(20,0)")
        digest.update(f"{name}:{tuple(df.agg(F.count(F.lit(1)), F.sum(row), F.sum(other)).first())}".encode())
    return digest.hexdigest()


def incremental_fact_sales(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    source: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The stored sales fact over the bronze sales plus every landed sales file.

    The fact is stored in parts. The first holds the bronze sales and all files
    landed until then, and its dimensions are stored with it. Each later run looks up
    the lines of new batches in those dimensions and adds a part; without new files
    it writes nothing. Changed bronze tables may give old lines other keys, so then
    the fact starts over with a first part. A part counts once its entry under
    ``fact_parts`` is written, so a stopped run leaves the fact as it was. Files
    refused later than they were taken are left out on reading.
    """
    ingest = _run(spark, source, state_root, SALES, max_files_per_trigger=max_files_per_trigger)
    root, version = ingest.root, content_version(bronze)
    spark.createDataFrame([], PARTS_SCHEMA).write.mode("ignore").parquet(f"{root}/fact_parts/none")
    entries = spark.read.schema(PARTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/fact_parts")
    # One row for each run that added lines since the dimensions last changed.
    parts = sorted(entries.where(F.col("version") == version).collect(), key=lambda p: p.last_batch)
    landed = spark.read.parquet(f"{root}/rows")
    newest = landed.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    if not parts or newest > parts[-1].last_batch:
        new = f"{root}/fact/{uuid.uuid4().hex}"
        lines = landed.select(*SALES.columns, "file_name", "landed_at", "batch_id")
        if parts:
            customers, products = parts[-1].customers, parts[-1].products
            lines = lines.where(F.col("batch_id") > parts[-1].last_batch)
        else:
            customers, products = f"{new}-customers", f"{new}-products"
            b = Build(bronze)
            b.dim_customers.df.write.parquet(customers)
            b.dim_products.df.write.parquet(products)
            lines = bronze["crm_sales_details"].select(*SALES.columns).unionByName(lines, allowMissingColumns=True)
        dimensions = [Keyed(df, df.count()) for df in (spark.read.parquet(customers), spark.read.parquet(products))]
        clean = silver.sales(lines, {"file_name": F.col("file_name"), "landed_at": F.col("landed_at")})
        gold.sales_with_keys(clean, *dimensions).select(*gold.fact_columns(), "file_name", "landed_at").write.parquet(new)
        entry = (version, newest, new, customers, products)
        spark.createDataFrame([entry], PARTS_SCHEMA).coalesce(1).write.parquet(f"{root}/fact_parts/{uuid.uuid4().hex}")
        parts.append(Row(*PARTS_SCHEMA.replace(" string", "").replace(" long", "").split(", "))(*entry))
    refused = ingest.files().where("refused").select("file_name", "landed_at")
    return spark.read.parquet(*(p.fact for p in parts)).join(refused, ["file_name", "landed_at"], "left_anti").select(*gold.FACT_COLUMNS)
