"""Reports on how the warehouse runs: its loads and the deliveries of the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.history import carry_forward
from tidewater.sources import landing
from tidewater.sources.schemas import SALES

_STORE_FILE = r"^source_crm/sales_details_([0-9]+)_([0-9]{8})\.csv\z"


def load_history(log: DataFrame) -> DataFrame:
    """Every logged load with the change of rows and seconds since the last
    successful load of the same table.

    Loads of a table (layer and name) are ordered by start, then load id. Failed and
    unfinished loads are listed without changes and are never compared with.
    """
    done = F.when(F.col("status") == "ok", F.struct("rows_written", "seconds"))
    compared = carry_forward(log, ["layer", "table_name"], ["started_at", "load_id"], done, "before")
    change = lambda c: F.when(F.col("status") == "ok", F.col(c).cast("bigint") - F.col(f"before.{c}")).alias(f"{c.split('_')[0]}_change")
    return compared.select(
        "load_id", "layer", "table_name", "started_at", "status", "rows_written", "seconds", change("rows_written"), change("seconds")
    )


LOAD_HISTORY_SQL = """
SELECT load_id, layer, table_name, started_at, status, rows_written, seconds,
  CASE WHEN status = 'ok' THEN rows_written - before.r END AS rows_change,
  CASE WHEN status = 'ok' THEN CAST(seconds AS BIGINT) - before.s END AS seconds_change
FROM (
  SELECT *, last_value(CASE WHEN status = 'ok' THEN {'r': rows_written, 's': seconds} END IGNORE NULLS) OVER (
    PARTITION BY layer, table_name ORDER BY started_at NULLS FIRST, load_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM load_log)
"""


def landed_sales_by_store(lines: DataFrame, max_bad_lines: int = landing.MAX_BAD_LINES) -> DataFrame:
    """Lines, orders and sales of every store and day, from the names and latest
    landings of the stores' sales files.

    Each store has a row for every day from its first file to the last day of any store:
    ``missing`` without a file, ``refused`` with more than ``max_bad_lines`` bad
    lines, ``loaded`` otherwise, a file with only a header included.
    """
    part = lambda i: F.regexp_extract("file_name", _STORE_FILE, i)
    day = F.try_to_date(part(2), "yyyyMMdd")
    files = lines.groupBy("file_name").agg(F.lit(1)).select("file_name", part(1).alias("store"), day.alias("sales_date")).where("store <> '' and sales_date is not null")
    # One row for each store, then one for each of its days.
    last = files.agg(F.max("sales_date").alias("last"))
    stores = files.groupBy("store").agg(F.min("sales_date").alias("first")).join(F.broadcast(last))
    calendar = stores.select("store", F.explode(F.sequence("first", "last")).alias("sales_date"))

    mine = lines.where(F.col("file_name").rlike(_STORE_FILE))
    parsed = landing.parse_lines(landing.pick_landing(mine, "latest"))
    good = F.col("reason").isNull()
    value = lambda name: F.when(good & (F.get("parts", F.lit(SALES.columns.index(name))) != ""), F.get("parts", F.lit(SALES.columns.index(name))))
    # Orders are counted after one row is left of each, so a large file is counted by many tasks.
    orders = parsed.groupBy("file_name", value("sls_ord_num").alias("order")).agg(
        F.count_if(good).alias("lines"), F.count_if(~good).alias("bad"), F.sum(value("sls_sales").try_cast("bigint")).alias("sales")
    )
    totals = orders.groupBy("file_name").agg(F.sum("lines").alias("lines"), F.sum("bad").alias("bad"), F.count("order").alias("orders"), F.sum("sales").alias("sales"))
    days = calendar.join(files, ["store", "sales_date"], "left").join(totals, "file_name", "left")
    status = F.when(F.col("file_name").isNull(), "missing").when(F.col("bad") > max_bad_lines, "refused").otherwise("loaded")
    loaded = F.col("status") == "loaded"
    return days.withColumn("status", status).select(
        "store", "sales_date", "status", *(F.coalesce(F.when(loaded, F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "orders")),
        F.when(loaded, F.col("sales")).cast("bigint").alias("total_sales"),
    )
