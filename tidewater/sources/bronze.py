"""Readers for the bronze tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.schemas import BY_TABLE, SOURCES


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a bronze table and fit it to its declared column list and types.

    Columns are selected by name in declared order and cast to the declared
    type, so a reader never depends on the physical column order of a file.
    """
    spec = BY_TABLE[table]
    df = read_table(spark, folder, table)
    return df.select([df[f.name].cast(f.spark_type).alias(f.name) for f in spec.fields])


def read_all_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six bronze tables, keyed by table name."""
    return {s.table: read_bronze(spark, folder, s.table) for s in SOURCES}
