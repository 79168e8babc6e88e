"""Swarm alarms: the moments at which arriving events make a grid cell dense.

An event counts from its arrival until ``window_hours`` after its origin time. So the events that
count in a cell are its arrivals less those that have run out, which is a running total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.config import SWARM_MIN_EVENTS, SWARM_RADIUS_KM, SWARM_WINDOW_HOURS
from tremor.functions.geo import cell_index, grid_size
from tremor.functions.time import MICROS_PER_HOUR, hour_bucket
from tremor.operators.messages import is_valid
from tremor.operators.sequence import with_sequence

ARRIVAL = ["timestamp", "partition", "offset"]
CELL = ["lat_index", "lon_index"]


def first_arrivals(decoded: DataFrame, window_hours: float = SWARM_WINDOW_HOURS, radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """The first valid record of each event id by arrival, with its cell and the time until which it counts."""
    grid = grid_size(radius_km)
    until = F.timestamp_micros(F.unix_micros("event_time") + F.lit(int(window_hours * MICROS_PER_HOUR)))
    kept = F.struct(*ARRIVAL, "event_time", "magnitude", until.alias("until"),
                    cell_index(F.col("latitude"), grid).alias("lat_index"), cell_index(F.col("longitude"), grid).alias("lon_index"))
    return decoded.where(is_valid()).groupBy("event_id").agg(F.min(kept).alias("first")).select("event_id", "first.*")


def is_late() -> Column:
    """The event had run out before it arrived."""
    return F.col("until") < F.col("timestamp")


def swarm_alerts(arrivals: DataFrame, min_events: int = SWARM_MIN_EVENTS) -> DataFrame:
    """A row for each arrival with which exactly ``min_events`` events count in its cell: the event, its
    cell, and the earliest time and greatest magnitude of those events.

    A cell that falls below and fills again is reported again. Late events, and those whose position has no
    cell, take no part. The running total goes over all cells in one order: each event is added once and taken away once,
    so every cell starts from zero, and a crowded cell is split over tasks like any other stretch."""
    counted = arrivals.where(~is_late() & F.col("lat_index").isNotNull() & F.col("lon_index").isNotNull())
    changes = counted.select(*CELL, *ARRIVAL, "event_id", F.explode(F.array(
        F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("*", "c.*").drop("c")
    # An event still counts at the very moment it runs out.
    order = [*map(F.col, CELL), F.col("at"), F.col("change").desc(), F.col("partition"), F.col("offset")]
    full = with_sequence(changes, order, "_n", {"counting": "change"}).where((F.col("change") == 1) & (F.col("counting") == min_events))
    alerts = full.select(*CELL, F.col("event_id").alias("alert"), F.struct(*ARRIVAL).alias("raised"),
                         hour_bucket(F.col("timestamp")).alias("hour"))
    # What counted then is found by the hours in which it did, up to the last alert.
    last = alerts.agg(F.max("hour")).first()[0]
    hours = F.sequence(hour_bucket(F.col("timestamp")), F.least(hour_bucket(F.col("until")), F.lit(last or 0)))
    present = counted.where(hour_bucket(F.col("timestamp")) <= F.lit(last)).select(
        *CELL, F.struct(*ARRIVAL).alias("arrived"), "event_time", "until", "magnitude", F.explode(hours).alias("hour"))
    return alerts.join(present, [*CELL, "hour"]).where(
        (F.col("arrived") <= F.col("raised")) & (F.col("until") >= F.col("raised.timestamp"))).groupBy("alert", "raised", *CELL).agg(
        F.min("event_time").alias("started_at"), F.max("magnitude").alias("max_magnitude")).select(
        F.col("alert").alias("event_id"), F.col("raised.timestamp").alias("raised_at"), *CELL, "started_at", "max_magnitude")
