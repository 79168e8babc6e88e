"""Dashboard panels over the window frame: KPIs, histogram, recent rows, map layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.config import HISTOGRAM_BINS, RECENT_ROWS
from tremor.functions.display import (
    count_label, depth_label, glow_radius, magnitude_band, magnitude_label, marker_radius,
)
from tremor.functions.measures import int_div, magnitude_micros
from tremor.functions.time import lookback_start, time_label
from tremor.operators.window import newest_first_order, since

KPI_COLUMNS = ["event_count", "max_magnitude", "avg_magnitude", "avg_depth_km", "active_swarms"]

# Histogram arithmetic runs in whole units of 1e-8 magnitude: magnitudes have
# 6 decimals, so every candidate width for a non-zero range is a whole number
# of these units and bin edges are exact.
HIST_UNIT = 100_000_000
_MICRO_TO_UNIT = HIST_UNIT // 1_000_000
_FLAT_WIDTH_UNITS = HIST_UNIT // 10  # width 0.1 when max equals min
# Candidate widths 1, 2 and 5 x 10^k in units, smallest first.
_WIDTH_CANDIDATES = [m * 10**k for k in range(0, 18) for m in (1, 2, 5)]


def kpi_summary(window: DataFrame, active_swarms: Column) -> DataFrame:
    """Exactly one row, also for an empty window (count 0, null statistics).

    ``active_swarms`` is a scalar column, e.g. ``swarms.select(count).scalar()``.
    """
    return window.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("magnitude").alias("max_magnitude"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.avg("depth_km").alias("avg_depth_km"),
    ).select(
        "event_count", "max_magnitude", "avg_magnitude", "avg_depth_km",
        active_swarms.cast("long").alias("active_swarms"),
    )


def kpis_by_window(events: DataFrame, hours: list[int], as_of: datetime, active_swarms: Column) -> DataFrame:
    """:func:`kpi_summary` of several look-backs from one pass over ``events``: a row for each of ``hours``."""
    tiles = []
    for h in hours:
        inside = F.col("event_time") >= lookback_start(as_of, h)
        tiles.append(F.struct(
            F.lit(h).cast("int").alias("window_hours"), F.count_if(inside).alias("event_count"),
            F.max(F.when(inside, F.col("magnitude"))).alias("max_magnitude"),
            F.avg(F.when(inside, F.col("magnitude"))).alias("avg_magnitude"),
            F.avg(F.when(inside, F.col("depth_km"))).alias("avg_depth_km")))
    found = since(events, lookback_start(as_of, max(hours))).agg(F.array(*tiles).alias("tiles"))
    return found.select(F.inline("tiles")).withColumn("active_swarms", active_swarms.cast("long"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """KPI tiles as displayed text."""
    return kpis.select(
        count_label(F.col("event_count")).alias("total_events"),
        magnitude_label(F.col("max_magnitude"), 1).alias("strongest"),
        magnitude_label(F.col("avg_magnitude"), 2).alias("avg_magnitude_label"),
        depth_label(F.col("avg_depth_km")).alias("avg_depth_label"),
        "active_swarms",
    )


def histogram_width_units(lo_units: Column, hi_units: Column, nbins: int | Column) -> Column:
    """Bin width in units: the smallest 1, 2 or 5 x 10^k that is at least
    ``(max - min) / nbins``; 0.1 when max equals min."""
    need = int_div(hi_units - lo_units + nbins - 1, F.lit(1) * nbins)  # ceil((max - min) / nbins)
    expr = F.when(hi_units == lo_units, F.lit(_FLAT_WIDTH_UNITS).cast("long"))
    for c in _WIDTH_CANDIDATES:
        expr = expr.when(need <= c, F.lit(c).cast("long"))
    return expr


def width_units(lo: int, hi: int, nbins: int) -> int:
    """Python form of :func:`histogram_width_units` for one (min, max) pair."""
    if hi == lo:
        return _FLAT_WIDTH_UNITS
    need = -(-(hi - lo) // nbins)
    return next(c for c in _WIDTH_CANDIDATES if c >= need)


def magnitude_units(mag: Column) -> Column:
    """Magnitude rounded to 6 decimals, in histogram units (exact long); null beyond what a long holds."""
    return F.try_multiply(magnitude_micros(mag), F.lit(_MICRO_TO_UNIT))


def floor_div(a: Column, b: Column) -> Column:
    """Floor division of longs for a positive divisor."""
    return int_div(a - F.pmod(a, b), b)


def units_to_double(units: Column) -> Column:
    return (units.cast("decimal(38,0)") / F.lit(HIST_UNIT)).cast("double")


def bin_edges(bin_index: Column, width_units: Column) -> tuple[Column, Column]:
    start = bin_index * width_units
    return units_to_double(start), units_to_double(start + width_units)


class ExactBins:
    """Bins of magnitudes in whole units, exact in decimal."""

    units = staticmethod(magnitude_units)
    width = staticmethod(histogram_width_units)
    index = staticmethod(floor_div)
    edges = staticmethod(bin_edges)


class WideBins:
    """Bins of magnitudes too large for whole units, in floating point: there six decimals don't exist any more."""

    @staticmethod
    def units(mag: Column) -> Column:
        return F.when(~F.isnan(mag) & (F.abs(mag) < float("inf")), mag)

    @staticmethod
    def width(lo: Column, hi: Column, nbins: Column) -> Column:
        need = hi / nbins - lo / nbins  # the range itself may be too large
        power = F.floor(F.log10(need)) - 1
        candidates = F.array(*[F.pow(F.lit(10.0), power + k) * m for k in range(3) for m in (1, 2, 5)])
        return F.when(lo == hi, F.lit(0.1)).otherwise(F.get(F.filter(candidates, lambda c: c >= need), F.lit(0)))

    @staticmethod
    def index(mag: Column, width: Column) -> Column:
        bins = F.least(F.greatest(mag / width, F.lit(-1.7e308)), F.lit(1.7e308))
        return F.when(F.abs(bins) < 2.0**53, F.floor(bins).cast("double")).otherwise(bins)

    @staticmethod
    def edges(index: Column, width: Column) -> tuple[Column, Column]:
        return index * width, (index + 1) * width


LARGEST_EXACT = 9e10


def bins_for(largest: float | None) -> type[ExactBins] | type[WideBins]:
    """How to bin magnitudes of which none is larger, whatever its sign."""
    return WideBins if largest is not None and largest >= LARGEST_EXACT else ExactBins


def magnitude_histogram(window: DataFrame, nbins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per fixed-width, left-closed magnitude bin; empty bins omitted.

    Every finite magnitude is counted. The width comes from a one-row min/max aggregate, fetched once
    and used as a literal; bins are then one partially-aggregated ``groupBy``.
    """
    finite = window.select(WideBins.units(F.col("magnitude")).alias("magnitude")).where("magnitude is not null")
    bins = bins_for(finite.agg(F.max(F.abs("magnitude"))).first()[0])
    units = finite.select(bins.units(F.col("magnitude")).alias("u"))
    found = units.agg(F.min("u").alias("lo"), F.max("u").alias("hi")).where("lo is not null").select(
        bins.width(F.col("lo"), F.col("hi"), F.lit(nbins))).first()
    if found is None:
        return window.sparkSession.createDataFrame([], "bin_start double, bin_end double, event_count long")
    width = F.lit(found[0]).cast("double" if bins is WideBins else "long")
    counts = units.groupBy(bins.index(F.col("u"), width).alias("bin")).agg(F.count(F.lit(1)).alias("event_count"))
    start, end = bins.edges(F.col("bin"), width)
    return counts.select(start.alias("bin_start"), end.alias("bin_end"), "event_count")


def recent_events(window: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` newest rows (top-k, no full sort) with rank and time label."""
    top = window.orderBy(*newest_first_order()).limit(n)
    # At most n rows: a single-partition window is bounded here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first_order())).cast("long"))
    return ranked.select(
        "rank", "event_id", time_label(F.col("event_time")).alias("time_label"),
        "magnitude", "depth_km", "place", "tsunami",
    )


def recent_events_sorted(recent: DataFrame, sort_by: str = "magnitude", ascending: bool = False) -> DataFrame:
    """The same rows (at most n) reordered by a user's column choice; ties
    keep their rank order, and no other row can enter."""
    key = F.col(sort_by).asc_nulls_last() if ascending else F.col(sort_by).desc_nulls_last()
    order = Window.orderBy(key, F.col("rank").asc())
    return recent.select(F.row_number().over(order).cast("long").alias("sort_rank"), *recent.columns)


def map_layer(window: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each window event with its band, RGBA colour, marker and glow radius, after the ``keep`` columns."""
    band = magnitude_band(F.col("magnitude"))
    radius = marker_radius(F.col("magnitude"))
    return window.select(
        *keep, "event_id", "latitude", "longitude", "magnitude", "title",
        band["band"].alias("band"),
        band["color_r"].alias("color_r"), band["color_g"].alias("color_g"),
        band["color_b"].alias("color_b"), band["color_a"].alias("color_a"),
        radius.alias("radius"), glow_radius(radius).alias("glow_radius"),
    )
