"""The dashboard's look-back window and its ordering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.config import REPORT_AS_OF
from tremor.functions.time import lookback_start
from tremor.operators.sequence import with_sequence

# Columns of the window frame that every dashboard panel reads.
WINDOW_COLUMNS = [
    "event_id", "magnitude", "place", "event_time", "latitude", "longitude",
    "depth_km", "tsunami", "title",
]


def since(events: DataFrame, start: Column) -> DataFrame:
    """Events with ``event_time >= start``; no upper bound, so future-dated
    events count. When the table has the ``event_date`` partition column, the
    same bound on it prunes whole partitions (and parquet row groups)."""
    cond = F.col("event_time") >= start
    if "event_date" in events.columns:
        cond = (F.col("event_date") >= F.to_date(start)) & cond
    return events.where(cond)


def events_in_window(
    events: DataFrame, hours: float = 24, as_of: datetime | str | None = REPORT_AS_OF
) -> DataFrame:
    """Events at or after ``as_of - hours``, projected to the window columns."""
    return since(events, lookback_start(as_of, hours)).select(*WINDOW_COLUMNS)


def newest_first_order() -> list[Column]:
    """Newest first; ties by event_id in byte order."""
    return [F.col("event_time").desc(), F.col("event_id").asc()]


def newest_first(events: DataFrame) -> DataFrame:
    return events.orderBy(*newest_first_order())


def ranked_newest_first(events: DataFrame, name: str = "rank") -> DataFrame:
    """All rows with their 1-based position newest first, computed without a
    single-task window."""
    ranked = with_sequence(events, newest_first_order(), name)
    return ranked.select(name, *events.columns)
