"""Exactly-once ingestion of landed files with Structured Streaming.

Landed lines are read as a file stream; the lines of one landing may come in
any number of input files and batches. Every micro-batch is handled by
``foreachBatch``:

1. the batch's files of the wanted source are reduced to their first landing;
2. other landings of files that an earlier batch took are skipped, using the
   registry of taken files kept under the state folder;
3. the remaining lines are parsed; good rows, rejected lines and the registry
   entries are written to folders named after the batch id.

A file with more than ``max_bad_lines`` bad lines over all batches is refused.
That can show late, so refused files are left out when outputs are read:
per-batch outputs keep the file name and landing time for that.

A batch that is replayed after a failure carries the same id and the same
input (the stream's checkpoint fixes both), and its folders are overwritten,
so every file contributes exactly once however often the job stops and
restarts. Extra per-batch outputs (daily totals, customer deltas, fact rows)
are written the same way by ``on_batch`` hooks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources import landing
from tidewater.sources.schemas import SourceSpec

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("data_lines", T.LongType(), True),
        T.StructField("bad_lines", T.LongType(), True),
    ]
)

BatchHook = Callable[[DataFrame, int, str], None]


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """All per-batch folders of one output, as one DataFrame (``batch_id`` dropped)."""
    path = f"{root}/{name}"
    try:
        df = spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


class LandedFileIngest:
    """Takes each landed file of one source once, at its first landing.

    ``source`` is a folder or glob of Parquet files with the landing columns.
    ``state_root`` holds the stream checkpoint and every output folder; it
    must be on shared storage for a cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_root: str,
        spec: SourceSpec,
        hooks: Sequence[BatchHook] = (),
        max_files_per_trigger: int | None = None,
        max_bad_lines: int = landing.MAX_BAD_LINES,
    ):
        self.spark = spark
        self.source = source
        self.root = state_root.rstrip("/")
        self.spec = spec
        self.hooks = list(hooks)
        self.max_files_per_trigger = max_files_per_trigger
        self.max_bad_lines = max_bad_lines

    # the per-batch step ----------------------------------------------------
    def _registry_before(self, batch_id: int) -> DataFrame:
        reg = self.spark.read.parquet(f"{self.root}/files")
        return reg.filter(F.col("batch_id") < batch_id).select("file_name", F.col("landed_at").alias("taken_at")).distinct()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        mine = batch.filter(landing.source_of(F.col("file_name")) == self.spec.stem)
        first = landing.pick_landing(mine, "first")
        taken = self._registry_before(batch_id)
        other = (first["file_name"] == taken["file_name"]) & (first["landed_at"] != taken["taken_at"])
        new = first.join(taken, other, "left_anti")
        parsed = landing.parse_lines(new).persist()
        try:
            verdicts = landing.file_verdicts(parsed, self.max_bad_lines)
            landing.typed_rows(parsed, self.spec).write.mode("overwrite").parquet(_batch_dir(self.root, "rows", batch_id))
            parsed.filter(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "line", "landed_at", "reason"
            ).write.mode("overwrite").parquet(_batch_dir(self.root, "rejects", batch_id))
            accepted = self.spark.read.parquet(_batch_dir(self.root, "rows", batch_id))
            for hook in self.hooks:
                hook(accepted, batch_id, self.root)
            # files with no data line at all are registered too: they were taken
            files = new.select("file_name", "landed_at").distinct()
            registry = files.join(verdicts.drop("source"), ["file_name", "landed_at"], "left").select(
                "file_name",
                "landed_at",
                F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            )
            registry.write.mode("overwrite").parquet(_batch_dir(self.root, "files", batch_id))
        finally:
            parsed.unpersist()

    # running -----------------------------------------------------------------
    def _init_outputs(self) -> None:
        """Write empty outputs under batch id -1, so every output folder exists
        before the first batch and readers never meet a missing path."""
        empty_lines = self.spark.createDataFrame([], LANDING_SCHEMA)
        parsed = landing.parse_lines(empty_lines)
        landing.typed_rows(parsed, self.spec).write.mode("overwrite").parquet(_batch_dir(self.root, "rows", -1))
        parsed.select("file_name", "line_no", "line", "landed_at", "reason").write.mode("overwrite").parquet(
            _batch_dir(self.root, "rejects", -1)
        )
        self.spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("overwrite").parquet(
            _batch_dir(self.root, "files", -1)
        )
        accepted = self.spark.read.parquet(_batch_dir(self.root, "rows", -1))
        for hook in self.hooks:
            hook(accepted, -1, self.root)

    def run(self) -> None:
        """Process everything available now, in as many micro-batches as the
        trigger setting gives, then stop. Safe to call again after a stop."""
        self._init_outputs()
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(self.source)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # results -------------------------------------------------------------------
    def rows(self) -> DataFrame:
        """Good rows of every taken, accepted file: file_name, line_no, the
        source columns and landed_at."""
        df = self.accepted("rows")
        return df.select("file_name", "line_no", *self.spec.columns, "landed_at")

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, self.root, "rejects")

    def files(self) -> DataFrame:
        """Taken files with their line counts over all batches, refused ones flagged."""
        return (
            read_batches(self.spark, self.root, "files").groupBy("file_name", "landed_at")
            .agg(F.sum("data_lines").alias("data_lines"), F.sum("bad_lines").alias("bad_lines"))
            .withColumn("refused", F.col("bad_lines") > self.max_bad_lines)
        )

    def accepted(self, name: str) -> DataFrame:
        """All batches of a per-batch output, without the refused files."""
        refused = self.files().filter("refused").select("file_name", "landed_at")
        return read_batches(self.spark, self.root, name).join(refused, ["file_name", "landed_at"], "left_anti")
