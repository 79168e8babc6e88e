"""Activity by region, as the place texts name it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.config import REPORT_AS_OF
from tremor.functions.time import lookback_start
from tremor.operators.swarms import strongest_first
from tremor.operators.window import since

EARLIER_DAYS = 6


def region_of(place: Column) -> Column:
    """What follows the last comma of a place, in lower case with single spaces; null if that is nothing."""
    text = F.trim(F.regexp_replace(F.lower(F.substring_index(place, ",", -1)), r"\s+", " "))
    return F.when(text != "", text)


def region_activity(events: DataFrame, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Per region: events of the last day, the daily average of the six days before, and the strongest event of all seven.

    Events without a region form a row of their own. One aggregate, partial in each task, so a
    region that holds most of the events is no burden."""
    recent = F.col("event_time") >= lookback_start(as_of, 24)
    found = since(events, lookback_start(as_of, 24 * (EARLIER_DAYS + 1))).groupBy(region_of(F.col("place")).alias("region")).agg(
        F.count_if(recent).alias("recent_count"), (F.count_if(~recent) / EARLIER_DAYS).alias("earlier_per_day"),
        F.min(strongest_first()).alias("main"))
    return found.select("region", "recent_count", "earlier_per_day", F.col("main.magnitude").alias("max_magnitude"),
                        F.col("main.event_id").alias("main_event_id"))
