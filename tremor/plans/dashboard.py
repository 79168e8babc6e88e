"""The dashboard's panels as batch jobs over the stored event table.

Every job takes one report clock ``as_of`` (the lower bound of each look-back
is ``as_of - hours``; there is no upper bound) and reads only the columns and
date partitions it needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.config import (
    DISPLAY_HOURS, HISTOGRAM_BINS, RECENT_ROWS, REPORT_AS_OF, SWARM_MIN_EVENTS,
    SWARM_RADIUS_KM, SWARM_WINDOW_HOURS,
)
from tremor.operators import analytics, swarms
from tremor.operators.window import events_in_window, ranked_newest_first
from tremor.session import configure
from tremor.sources.tables import read_events

AsOf = datetime | str | None


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_events(spark, tables_dir)


def event_window(spark: SparkSession, tables_dir: str, *, hours: float = DISPLAY_HOURS,
                 as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The display window, newest first, with a 1-based rank."""
    return ranked_newest_first(events_in_window(_events(spark, tables_dir), hours, as_of))


def detect_swarms(spark: SparkSession, tables_dir: str, *, window_hours: float = SWARM_WINDOW_HOURS,
                  min_events: int = SWARM_MIN_EVENTS, radius_km: float = SWARM_RADIUS_KM,
                  as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Swarm cells with the dashboard's default settings."""
    return swarms.detect_swarms(_events(spark, tables_dir), window_hours, min_events, radius_km, as_of)


def swarm_report(spark: SparkSession, tables_dir: str, *, window_hours: float = 24,
                 min_events: int = 3, radius_km: float = SWARM_RADIUS_KM,
                 as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The swarm panel: ranked swarm cells with the zone radius drawn on the map."""
    found = swarms.detect_swarms(_events(spark, tables_dir), window_hours, min_events, radius_km, as_of)
    return swarms.swarm_zones(swarms.rank_swarms(found), radius_km)


def event_cells(spark: SparkSession, tables_dir: str, *, radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """Every stored event tagged with its swarm grid cell."""
    return swarms.event_cells(_events(spark, tables_dir), radius_km)


def kpi_summary(spark: SparkSession, tables_dir: str, *, hours: float = DISPLAY_HOURS,
                swarm_window_hours: float = SWARM_WINDOW_HOURS, swarm_min_events: int = SWARM_MIN_EVENTS,
                swarm_radius_km: float = SWARM_RADIUS_KM, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The five KPI tiles. Swarms use their own look-back over the whole table."""
    events = _events(spark, tables_dir)
    found = swarms.detect_swarms(events, swarm_window_hours, swarm_min_events, swarm_radius_km, as_of)
    active = found.select(F.count(F.lit(1))).scalar()
    return analytics.kpi_summary(events_in_window(events, hours, as_of), active)


def kpi_labels(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The KPI tiles as displayed text."""
    return analytics.kpi_labels(kpi_summary(spark, tables_dir, **params))


def magnitude_histogram(spark: SparkSession, tables_dir: str, *, hours: float = DISPLAY_HOURS,
                        nbins: int = HISTOGRAM_BINS, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Magnitude counts per fixed-width bin over the display window."""
    window = events_in_window(_events(spark, tables_dir), hours, as_of)
    return analytics.magnitude_histogram(window, nbins)


def recent_events(spark: SparkSession, tables_dir: str, *, hours: float = DISPLAY_HOURS,
                  n: int = RECENT_ROWS, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The recent-events table: the n newest events of the window."""
    return analytics.recent_events(events_in_window(_events(spark, tables_dir), hours, as_of), n)


def recent_events_sorted(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The recent-events table re-sorted by magnitude; never a new selection."""
    return analytics.recent_events_sorted(recent_events(spark, tables_dir, **params))


def map_layer(spark: SparkSession, tables_dir: str, *, hours: float = DISPLAY_HOURS,
              as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Globe layer: each window event with band, colour and marker sizes."""
    return analytics.map_layer(events_in_window(_events(spark, tables_dir), hours, as_of))


def swarm_timeline(spark: SparkSession, tables_dir: str, *, window_hours: float = 24,
                   min_events: int = 3, radius_km: float = SWARM_RADIUS_KM,
                   as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Hourly event counts and strongest magnitude of each swarm cell of the panel."""
    return swarms.swarm_timeline(_events(spark, tables_dir), window_hours, min_events, radius_km, as_of)


def swarm_catalogue(spark: SparkSession, tables_dir: str, *, min_events: int = SWARM_MIN_EVENTS,
                    radius_km: float = SWARM_RADIUS_KM) -> DataFrame:
    """Every swarm of the whole event table, over neighbouring cells and successive hours."""
    return swarms.swarm_catalogue(_events(spark, tables_dir), min_events, radius_km)
