"""Replay the dashboard for every recorded render, with that render's clock
and widget settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import history, replay, rollup
from tremor.plans.topic import versions_of
from tremor.session import configure, new_work_dir
from tremor.sources.tables import read_events, read_topic, read_views


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_events(spark, tables_dir), read_views(spark, tables_dir)


def views_swarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The swarm cells each render's settings and time produce, ranked per render."""
    return replay.window_swarms(*_inputs(spark, tables_dir))


def views_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI tiles of every render, with its swarm count."""
    events, views = _inputs(spark, tables_dir)
    kpis = replay.window_kpis(events, views)
    counts = replay.swarm_counts(events, views)
    return kpis.join(counts, "view_id", "left").select(
        "view_id", "event_count", "max_magnitude", "avg_magnitude", "avg_depth_km",
        F.coalesce(F.col("active_swarms"), F.lit(0)).cast("long").alias("active_swarms"))


def views_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The magnitude histogram of every render's display window."""
    return replay.window_histograms(*_inputs(spark, tables_dir))


def views_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 newest events of every render's display window."""
    return replay.window_recent(*_inputs(spark, tables_dir))


def views_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI tiles that every render could have shown with what was stored or published by then."""
    events, views = _inputs(spark, tables_dir)
    periods = history.known_periods(versions_of(read_topic(spark, tables_dir)), events)
    return history.views_as_known(periods, views)


def rollup_quantiles(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Medians and 95th percentiles of every render's display window, from an hourly rollup that is
    written to a new folder first (by default under the shared checkpoint folder)."""
    events, views = _inputs(spark, tables_dir)
    path = path or new_work_dir(spark, "hourly-rollup")
    rollup.hourly_rollup(events).write.parquet(path)
    return rollup.window_quantiles(spark.read.parquet(path), events, views)
