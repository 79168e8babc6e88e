"""The monitoring tables, stored as one parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SNAPSHOTS = "feed_snapshots"
QUAKE_MESSAGES = "quake_messages"
QUAKE_EVENTS = "quake_events"
MONITOR_VIEWS = "monitor_views"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table."""
    return read_table(spark, tables_dir, QUAKE_EVENTS)


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed documents: snapshot_id, fetched_at, source_file, body."""
    return read_table(spark, tables_dir, FEED_SNAPSHOTS)


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records as a topic source returns them (key, value, partition, offset, ...)."""
    return read_table(spark, tables_dir, QUAKE_MESSAGES)


def read_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's render log."""
    return read_table(spark, tables_dir, MONITOR_VIEWS)
