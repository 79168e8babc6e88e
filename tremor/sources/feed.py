"""Landed feed documents: one GeoJSON file per fetch.

The feed is polled elsewhere and each response is landed as a file. Here a
folder of those files becomes the snapshot frame the feed jobs take:
``snapshot_id`` (a 64-bit hash of the file path), ``fetched_at`` (the file's
modification time), ``source_file`` and ``body`` (the whole text). A stream
takes files in modification-time order, up to ``max_bytes`` at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# What a micro-batch takes at most: a fixed number of files would leave it nearly empty when documents are small.
MAX_BYTES = 256 * 1024 * 1024


def _as_snapshots(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("body"),
    )


def read_feed(spark: SparkSession, path: str, streaming: bool = False, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Landed GeoJSON documents under ``path`` as snapshot rows (batch or stream)."""
    if streaming:
        files = (spark.readStream.format("text").option("wholeText", "true")
                 .option("maxBytesPerTrigger", str(max_bytes))
                 .option("maxFileAge", "36500d")  # documents count however late they land
                 .load(path))
    else:
        files = spark.read.format("text").option("wholeText", "true").load(path)
    return _as_snapshots(files)
