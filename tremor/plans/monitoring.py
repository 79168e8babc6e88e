"""Health of the stored event table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.config import REPORT_AS_OF
from tremor.functions.measures import magnitude_micros
from tremor.operators import decluster, regions
from tremor.operators.analytics import floor_div
from tremor.operators.layout import compact_events
from tremor.session import configure, new_work_dir
from tremor.sources.tables import read_events

# Rank accuracy of the delay percentiles: a returned value's rank is within
# count / DELAY_ACCURACY of the exact one.
DELAY_ACCURACY = 10_000


def delay_by_date(events: DataFrame, accuracy: int = DELAY_ACCURACY) -> DataFrame:
    """Per event_date: how long events took from origin time to the table.

    Percentiles come from mergeable sketches (partial aggregation per task),
    so a date holding most of the rows is never gathered into one task.
    """
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = events.where(F.col("ingested_at").isNotNull()).select("event_date", delay.alias("delay_s"))
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("delay_s").alias("min_delay_s"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("median_delay_s"),
        F.percentile_approx("delay_s", 0.95, accuracy).alias("p95_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > F.lit(86_400.0)).alias("stored_after_a_day"),
    )


def ingest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from event_time to ingested_at per event_date: the feed-to-table latency."""
    configure(spark)
    return delay_by_date(read_events(spark, tables_dir))


def completeness_by_type(events: DataFrame) -> DataFrame:
    """Per magnitude type: the magnitude of completeness by maximum curvature.

    Magnitudes (6 decimals) fall in 0.1-wide bins starting at multiples of
    0.1; Mc is the start of the most populated bin (the lowest on a tie).
    Types are compared trimmed and lower-cased. Two partially-aggregated
    passes: counts per (type, bin), then the top bin per type.
    """
    kind = F.lower(F.trim(F.col("mag_type")))
    tenths = floor_div(magnitude_micros(F.col("magnitude")), F.lit(100_000))
    binned = events.select(kind.alias("mag_type"), tenths.alias("bin"), "magnitude").where(
        F.col("bin").isNotNull())
    per_bin = binned.groupBy("mag_type", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.max("magnitude").alias("top"))
    per_type = per_bin.groupBy("mag_type").agg(
        F.sum("n").alias("events"),
        F.max(F.struct(F.col("n"), (-F.col("bin")).alias("neg_bin"))).alias("peak"),
        F.max("top").alias("max_magnitude"),
    )
    return per_type.select(
        "mag_type", F.col("events").cast("long"),
        ((-F.col("peak.neg_bin")).cast("decimal(20,0)") / F.lit(10)).cast("double").alias("mc"),
        F.col("peak.n").cast("long").alias("mc_events"),
        "max_magnitude",
    )


def magnitude_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude of completeness per magnitude type over the stored table."""
    configure(spark)
    return completeness_by_type(read_events(spark, tables_dir))


def event_table_compact(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Rewrite the event table, which small batches leave in many files, for lookups by time, area and magnitude: to a new
    folder, by default under the shared checkpoint folder."""
    configure(spark)
    return compact_events(read_events(spark, tables_dir), path or new_work_dir(spark, "compacted"))


def aftershock_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with its mainshock, so that background activity can be told from aftershocks."""
    configure(spark)
    return decluster.aftershock_sequences(read_events(spark, tables_dir))


def region_activity(spark: SparkSession, tables_dir: str, *, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Each region's events of the last day against its daily average over the six days before."""
    configure(spark)
    return regions.region_activity(read_events(spark, tables_dir), as_of)
