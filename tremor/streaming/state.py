"""Deduplication of a stream with bounded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shown_again(seen: DataFrame, before: DataFrame, horizon: Column) -> DataFrame:
    """When to show each id of ``seen`` (``event_id``, ``fetched_at``): at first, and again whenever more than two
    horizons have passed since it was last shown. ``before`` has the ids shown earlier (``shown_at``).

    Two, because the clock trails the latest snapshot by one horizon, for late ones, and an id is kept for
    another."""
    times = seen.groupBy("event_id").agg(F.sort_array(F.collect_set("fetched_at")).alias("times")).join(
        before.select("event_id", "shown_at"), "event_id", "left")

    def show(shown: Column, at: Column) -> Column:
        last = F.coalesce(F.try_element_at(shown, F.lit(-1)), F.col("shown_at"))
        return F.when(last.isNull() | (at > last + horizon + horizon), F.array_append(shown, at)).otherwise(shown)

    return times.select("event_id", F.explode(F.aggregate(
        "times", F.array().cast("array<timestamp>"), show)).alias("fetched_at"))
