"""Location for intermediate results that must outlive a task.

Intermediate tables are written under the session's checkpoint directory,
which on a cluster is a shared, fault-tolerant folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``). Only a local-mode session without one
gets a private temporary folder, because there every task runs on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint directory and read
    it back, fixing its values and cutting its lineage. With ``partition_by``
    the copy is laid out in folders per value, so filters on those columns
    read only their own folders."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
