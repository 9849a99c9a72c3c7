"""Surrogate keys that later loads never change."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import match_key, split_key
from tidewater.operators.keys import add_dense_key
from tidewater.operators.scratch import materialize
from tidewater.sources import landing
from tidewater.sources.schemas import CUSTOMERS, PRODUCTS

KEYS_SCHEMA = "entity string, natural_key string, surrogate_key long, first_file string"
FILES_SCHEMA = "file_name string"
PARTS_SCHEMA = "keys string, files string"


def _natural_keys(customers: DataFrame, products: DataFrame, *origin: str) -> DataFrame:
    """Customer ids and product numbers as ``(entity, natural_key, number, *origin)``;
    ``number`` sorts customers."""
    number = F.col("cst_id").cast("long")
    people = customers.select(F.lit("customer").alias("entity"), number.cast("string").alias("natural_key"), number.alias("number"), *origin)
    goods = products.select(F.lit("product").alias("entity"), match_key(split_key("prd_key")[1]).alias("natural_key"), F.lit(None).cast("long").alias("number"), *origin)
    return people.unionByName(goods).where("natural_key is not null")


def durable_keys(spark: SparkSession, bronze: Mapping[str, DataFrame], lines: DataFrame, root: str, max_bad_lines: int = landing.MAX_BAD_LINES) -> DataFrame:
    """The surrogate key of every customer and product that a load ever brought.

    The first run numbers the keys of the bronze tables; each run then adds those of
    customer and product files in ``lines`` that no earlier run took, in order of
    landing. A file counts at its first landing and is refused if it has more than
    ``max_bad_lines`` bad lines. Keys without a value get none.

    Keys are stored under ``root`` in parts that are only ever added. A part counts,
    together with the files it took, once its entry is written, so a stopped run
    changes nothing and the next one repeats it. One run at a time may write.
    """
    spark.createDataFrame([], PARTS_SCHEMA).write.mode("ignore").parquet(f"{root}/parts/none")
    # One row for each run that took files.
    parts = spark.read.schema(PARTS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/parts").collect()

    def stored(schema: str, folders: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    known, taken = stored(KEYS_SCHEMA, [p["keys"] for p in parts]), stored(FILES_SCHEMA, [p["files"] for p in parts])
    ours = landing.source_of(F.col("file_name")).isin(CUSTOMERS.stem, PRODUCTS.stem)
    fresh = lines.where(ours).join(taken, "file_name", "left_anti")
    if parts and fresh.isEmpty():
        return known

    parsed = materialize(landing.parse_lines(landing.pick_landing(fresh, "first")), "landed-keys")
    refused = landing.file_verdicts(parsed, max_bad_lines).where("refused").select("file_name")
    good = parsed.join(refused, "file_name", "left_anti")
    found = _natural_keys(landing.typed_rows(good, CUSTOMERS), landing.typed_rows(good, PRODUCTS), "landed_at", "file_name")
    if not parts:
        found = found.unionByName(_natural_keys(bronze["crm_cust_info"], bronze["crm_prd_info"]), allowMissingColumns=True)
    # NULL is the smallest value: the first load comes before every file.
    firsts = found.groupBy("entity", "natural_key", "number").agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    new = firsts.join(known, ["entity", "natural_key"], "left_anti").select("entity", "first", "number", "natural_key")
    numbered = add_dense_key(new, "place", [F.col(c).asc_nulls_first() for c in new.columns], "durable-keys").df

    # One row for each entity.
    before = numbered.groupBy("entity").agg((F.min("place") - 1).alias("before"))
    highest = known.groupBy("entity").agg(F.max("surrogate_key").alias("highest"))
    shift = before.join(highest, "entity", "left").select("entity", (F.coalesce("highest", F.lit(0)) - F.col("before")).alias("shift"))
    keyed = numbered.join(F.broadcast(shift), "entity").select("entity", "natural_key", (F.col("place") + F.col("shift")).alias("surrogate_key"), F.col("first.file_name").alias("first_file"))

    part = f"{root}/data/{uuid.uuid4().hex}"
    keyed.write.parquet(f"{part}/keys")
    fresh.select("file_name").distinct().write.parquet(f"{part}/files")
    spark.createDataFrame([(f"{part}/keys", f"{part}/files")], PARTS_SCHEMA).coalesce(1).write.parquet(f"{root}/parts/{uuid.uuid4().hex}")
    return stored(KEYS_SCHEMA, [*(p["keys"] for p in parts), f"{part}/keys"])
