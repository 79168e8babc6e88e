"""Swarm detection on the event grid.

A swarm is a grid cell (see :mod:`tremor.functions.geo`) that holds at least
``min_events`` events in a look-back. The position reported is the cell
centre. Aggregation is one shuffle on the cell index with map-side partial
aggregation, so a hot cell (an aftershock sequence) is collapsed before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.config import REPORT_AS_OF, SWARM_MIN_EVENTS, SWARM_RADIUS_KM, SWARM_WINDOW_HOURS
from tremor.functions.geo import cell_centre, cell_index, grid_size
from tremor.functions.measures import duration_minutes, magnitude_micros, max_tenths, mean_tenths
from tremor.functions.time import MICROS_PER_HOUR, hour_bucket, lookback_start
from tremor.operators.graph import components
from tremor.operators.joins import join_checked
from tremor.operators.sequence import with_sequence
from tremor.operators.window import since

SWARM_COLUMNS = [
    "latitude", "longitude", "event_count", "max_magnitude", "avg_magnitude", "duration_minutes",
]


def event_cells(events: DataFrame, radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """Every event with its cell index and cell centre for one cell size.

    A narrow projection: no shuffle, whatever the table size.
    """
    grid = grid_size(radius_km)
    lat_i = cell_index(F.col("latitude"), grid)
    lon_i = cell_index(F.col("longitude"), grid)
    return events.select(
        "event_id",
        lat_i.alias("lat_index"),
        lon_i.alias("lon_index"),
        cell_centre(lat_i, grid).alias("cell_latitude"),
        cell_centre(lon_i, grid).alias("cell_longitude"),
    )


def cell_partials(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable per-group swarm partials: count, max and exact sum of
    micro-magnitudes, earliest and latest time."""
    mm = F.col("_mag_micros")
    return tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(mm).alias("mag_count"),
        F.max(mm).alias("max_micros"),
        F.sum(mm).alias("sum_micros"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def tag_for_swarms(events: DataFrame, grid: float | Column) -> DataFrame:
    """Columns swarm aggregation needs: cell indexes, micro-magnitude, time."""
    return events.select(
        cell_index(F.col("latitude"), grid).alias("lat_index"),
        cell_index(F.col("longitude"), grid).alias("lon_index"),
        magnitude_micros(F.col("magnitude")).alias("_mag_micros"),
        "event_time",
    )


def finish_swarms(partials: DataFrame, grid: float | Column, min_events: int | Column) -> DataFrame:
    """Threshold merged partials and turn them into the swarm columns."""
    return partials.where(F.col("event_count") >= min_events).select(
        *[c for c in partials.columns if c not in {
            "lat_index", "lon_index", "event_count", "mag_count", "max_micros",
            "sum_micros", "first_time", "last_time"}],
        cell_centre(F.col("lat_index"), grid).alias("latitude"),
        cell_centre(F.col("lon_index"), grid).alias("longitude"),
        F.col("event_count").cast("long").alias("event_count"),
        max_tenths(F.col("max_micros")).alias("max_magnitude"),
        mean_tenths(F.col("sum_micros"), F.col("mag_count")).alias("avg_magnitude"),
        duration_minutes(F.col("first_time"), F.col("last_time")).alias("duration_minutes"),
    )


def detect_swarms(
    events: DataFrame,
    window_hours: float = SWARM_WINDOW_HOURS,
    min_events: int = SWARM_MIN_EVENTS,
    radius_km: float = SWARM_RADIUS_KM,
    as_of: datetime | str | None = REPORT_AS_OF,
) -> DataFrame:
    """Cells with at least ``min_events`` events at or after ``as_of - window_hours``."""
    grid = grid_size(radius_km)
    recent = since(events, lookback_start(as_of, window_hours))
    partials = cell_partials(tag_for_swarms(recent, grid), ["lat_index", "lon_index"])
    return finish_swarms(partials, grid, min_events).select(*SWARM_COLUMNS)


def swarm_order() -> list[Column]:
    """Most events first, then by centre."""
    return [F.col("event_count").desc(), F.col("latitude").asc(), F.col("longitude").asc()]


def rank_swarms(swarms: DataFrame, name: str = "rank") -> DataFrame:
    """Swarms with their 1-based rank by :func:`swarm_order`."""
    ranked = with_sequence(swarms, swarm_order(), name)
    return ranked.select(name, *swarms.columns)


def swarm_zones(swarms: DataFrame, radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """The swarm report row: swarm columns plus the zone radius in metres."""
    return swarms.withColumn("zone_radius_m", F.lit(int(round(radius_km * 1000))).cast("long"))


def swarm_timeline(events: DataFrame, window_hours: float = 24, min_events: int = 3,
                   radius_km: float = SWARM_RADIUS_KM, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Per swarm cell and hour of its look-back: events and strongest magnitude.

    The look-back's events are tagged with their cell once; swarm cells (at
    least ``min_events``) are found by a partially-aggregated count and kept
    with a semi-join, broadcast after a size check.
    """
    grid = grid_size(radius_km)
    tagged = since(events, lookback_start(as_of, window_hours)).select(
        cell_index(F.col("latitude"), grid).alias("lat_index"),
        cell_index(F.col("longitude"), grid).alias("lon_index"),
        "event_time", "magnitude")
    keys = ["lat_index", "lon_index"]
    cells = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_events).select(*keys)
    in_swarms = join_checked(tagged, cells, keys, "left_semi")
    hourly = in_swarms.groupBy(*keys, hour_bucket(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("event_count"), F.max("magnitude").alias("max_magnitude"))
    return hourly.select(
        cell_centre(F.col("lat_index"), grid).alias("latitude"),
        cell_centre(F.col("lon_index"), grid).alias("longitude"),
        F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        F.col("event_count").cast("long"), "max_magnitude",
    )


def strongest_first() -> Column:
    """A key whose minimum is the event of greatest magnitude: on a tie the earliest, then the one with the smallest id."""
    return F.struct((F.lit(0.0) - F.col("magnitude")).alias("weakness"), "event_time", "event_id", "magnitude", "latitude", "longitude")


def swarm_catalogue(events: DataFrame, min_events: int = SWARM_MIN_EVENTS, radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """Every swarm in the history of ``events``, whole, where the grid and the clock would split it.

    A cell that holds at least ``min_events`` in a clock hour is dense then. Dense cells next to
    each other, in the same hour or successive ones, belong together, and so does all that such
    links connect. Cells on either side of 180 degrees are not neighbours.

    Events are reduced to one row for each cell and hour before any of that, and a dense cell-hour
    looks for neighbours by their keys, so no two events are ever compared.
    """
    grid = grid_size(radius_km)
    node = F.struct(hour_bucket(F.col("event_time")).alias("hour"), cell_index(F.col("latitude"), grid).alias("lat_index"),
                    cell_index(F.col("longitude"), grid).alias("lon_index"))
    dense = events.groupBy(node.alias("node")).agg(
        F.count(F.lit(1)).alias("event_count"), F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"), F.min(strongest_first()).alias("main"),
    ).where(F.col("event_count") >= min_events).checkpoint()
    # Each pair of neighbours is found from its earlier side.
    later = [(h, y, x) for h in (0, 1) for y in (-1, 0, 1) for x in (-1, 0, 1) if (h, y, x) > (0, 0, 0)]
    around = F.explode(F.array(*[F.struct(
        (F.col("node.hour") + h).alias("hour"), (F.col("node.lat_index") + y).alias("lat_index"),
        (F.col("node.lon_index") + x).alias("lon_index")) for h, y, x in later]))
    edges = dense.select(F.col("node").alias("a"), around.alias("b")).join(dense.select(F.col("node").alias("b")), "b")
    found = dense.join(components(edges.select("a", "b")), "node", "left").groupBy(
        F.coalesce("root", "node").alias("swarm")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.count_distinct("node.lat_index", "node.lon_index").alias("cell_count"),
        F.sum("event_count").alias("event_count"), F.min("main").alias("main"))
    return found.select(
        F.col("main.event_id").alias("main_event_id"), "started_at", "ended_at", "cell_count", "event_count",
        F.col("main.magnitude").alias("max_magnitude"), F.col("main.latitude").alias("latitude"),
        F.col("main.longitude").alias("longitude"))
