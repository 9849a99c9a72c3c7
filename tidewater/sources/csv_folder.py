"""Delivered CSV files as physical lines with their numbers.

Spark cuts a large file into splits that different tasks read, so no task knows how
many lines come before its own. Lines are counted for each split; a line's number
is its place in the split plus the lines of all earlier splits of its file.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` and its subfolders.

    Returns ``file_name`` (relative to the folder), ``line_no`` (from 1), ``line``
    and ``landed_at`` (when the file was last changed), headers and blank lines
    included. Only a line feed ends a line; one at the end of a file adds no line.
    All other characters stay, save a byte order mark at the start of a file. Files
    whose name begins with ``_`` or ``.`` are left out, as everywhere in Spark.

    The lines are copied under the checkpoint directory once, so a file that
    changes or disappears later doesn't change them.
    """
    root = urlparse(folder).path.rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    scanned = files.select(
        F.substr(path, F.instr(path, root) + len(root)).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
    lines = materialize(scanned, "lines")
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (
        lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
        .select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line", "landed_at")
