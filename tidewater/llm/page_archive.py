"""Archiving web pages as WARC records, equal pages once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.warc import register
from tidewater.operators.scratch import materialize

ID_PREFIX = "<urn:page:"


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to a new
    ``folder``. Of rows with equal ``html`` (NULL is the empty text), those with
    the smallest ``page_id`` are responses and the others revisits that refer to
    it. Rows without an id are revisits too where another row has one."""
    register(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    sums = materialize(pages.select("page_id", F.sha1(html.cast("binary")).alias("sum")), "checksums")
    groups = sums.groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    record = lambda c: F.concat(F.lit(ID_PREFIX), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    (
        pages.withColumn("sum", F.sha1(html.cast("binary"))).join(groups, "sum", "left")
        .select(record("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.when(revisit, record("first")).alias("refers_to"), html.cast("binary").alias("payload"))
        .write.format("warc").mode("append").save(folder)
    )


def read_archive(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Records of an archive with page ids again; payloads only if asked for."""
    register(spark)
    whole = spark.read.format("warc").option("payload", str(with_payload).lower()).load(folder)
    return whole.withColumn("page_id", F.expr("try_cast(regexp_extract(record_id, ':([0-9-]*)>$', 1) as bigint)")).withColumn(
        "refers_to", F.expr("try_cast(regexp_extract(refers_to, ':([0-9-]*)>$', 1) as bigint)")
    )
