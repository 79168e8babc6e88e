"""Replay dashboard panels for every recorded render (one row per view).

Each render has its own clock (``viewed_at``) and widget settings, so each
view's look-back is ``[viewed_at - hours, +inf)``. No look-back ends, so a later
one lies within every earlier one, and one sweep serves them all:

* The lower bounds, in order, cut time into intervals. Each event falls into
  one interval and is aggregated there, map-side first, so that a hot hour or
  cell is collapsed (per cell, or per magnitude, where the panel needs it).
* Running totals from the newest interval back give each look-back's result. A
  cell without events in an interval has no row there: its last total holds for
  all the look-backs in between.

Views that share a clock and setting share one look-back computation, and a
view's newest ``n`` events are the newest ``n`` events of the whole table cut at
its lower bound: the recent table needs only one global top-n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.config import HISTOGRAM_BINS, RECENT_ROWS, TIME_WINDOW_HOURS
from tremor.functions.geo import cell_centre, cell_index, grid_size, grid_size_col
from tremor.functions.measures import duration_minutes, magnitude_micros, max_tenths, mean_tenths
from tremor.functions.time import MICROS_PER_HOUR, hour_bucket, time_label
from tremor.operators.analytics import WideBins, bins_for
from tremor.operators.joins import join_checked
from tremor.operators.swarms import cell_partials
from tremor.operators.window import newest_first_order, since


def display_hours(label: Column) -> Column:
    """Hours of a display-window label ('Last 24 hours' -> 24)."""
    expr = None
    for name, hours in TIME_WINDOW_HOURS.items():
        expr = F.when(label == name, F.lit(hours)) if expr is None else expr.when(label == name, F.lit(hours))
    return expr


def lower_bound(clock: Column, hours: Column) -> Column:
    """``clock - hours``, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(clock) - hours.cast("long") * F.lit(MICROS_PER_HOUR))


def with_display_bound(views: DataFrame) -> DataFrame:
    return views.withColumn("lower", lower_bound(F.col("viewed_at"), display_hours(F.col("time_window"))))


def with_swarm_bound(views: DataFrame) -> DataFrame:
    return views.withColumn("lower", lower_bound(F.col("viewed_at"), F.col("swarm_window_h")))


def _earliest(windows: DataFrame) -> Column:
    """The earliest lower bound, fetched once (one value) and used as a
    literal, so it reaches the parquet scan as a pushed filter and prunes
    event_date partitions."""
    return F.timestamp_micros(F.lit(windows.agg(F.unix_micros(F.min("lower"))).first()[0]).cast("long"))


def _pruned(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Events at or after the earliest lower bound, other date partitions left unread."""
    return since(events, _earliest(windows))


def _numbered(windows: DataFrame, by: list[str]) -> DataFrame:
    """Distinct look-backs with their ``index``, earliest lower bound first (within ``by``, if any)."""
    order = Window.partitionBy(*(by or [F.lit(0)])).orderBy("lower")
    return windows.withColumn("index", F.row_number().over(order)).checkpoint()


def _with_interval(events: DataFrame, lookbacks: DataFrame, by: list[str]) -> DataFrame:
    """Events with ``interval``, the index of the last look-back that begins at or before them; events
    before all of them are left out.

    A table with a row for each hour that has lower bounds in or around it says how many bounds come
    before and which lie within; an event reads its own hour's row. All hours after the latest bound share one."""
    keys = by or ["_all"]
    bounds = lookbacks.withColumn("_all", F.lit(0)).withColumn("hour", hour_bucket(F.col("lower")))
    latest = F.lit(bounds.agg(F.max("hour")).first()[0]).cast("long")
    within = bounds.groupBy(*keys, "hour").agg(F.collect_list("lower").alias("bounds"))
    span = bounds.groupBy(*keys).agg(F.min("hour").alias("_first")).select(
        *keys, F.explode(F.sequence("_first", latest + 1)).alias("hour"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = span.join(within, [*keys, "hour"], "left").withColumn(
        "before", F.coalesce(F.sum(F.coalesce(F.size("bounds"), F.lit(0))).over(earlier), F.lit(0))).checkpoint()
    own_hour = F.least(hour_bucket(F.col("event_time")), latest + 1)
    placed = join_checked(events.withColumns({"_all": F.lit(0), "hour": own_hour}), hours, [*keys, "hour"])
    passed = F.coalesce(F.size(F.filter("bounds", lambda b: b <= F.col("event_time"))), F.lit(0))
    return placed.withColumn("interval", F.col("before") + passed).where("interval > 0").drop("_all", "hour", "bounds", "before")


def _running(partials: DataFrame, keys: list[str], **merges: Callable[[str], Column]) -> DataFrame:
    """Totals from the newest interval back to each, for every combination of ``keys``.

    ``partials`` has a row for each of these and interval, so no more than there are look-backs for one of them. The
    totals of a row hold for the look-backs from ``since`` to ``interval``."""
    newest_first = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(F.col("interval").desc())
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    return partials.select(
        *keys, "interval", (F.coalesce(F.lead("interval").over(newest_first), F.lit(0)) + 1).alias("since"),
        *[merge(name).over(so_far).alias(name) for name, merge in merges.items()])


def _each_lookback(totals: DataFrame) -> DataFrame:
    return totals.withColumn("index", F.explode(F.sequence(F.col("since").cast("int"), F.col("interval").cast("int")))).drop(
        "since", "interval")


# ---------------------------------------------------------------- KPIs

def _kpi_partials() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum("magnitude").alias("sum_magnitude"),
        F.count("magnitude").alias("mag_count"),
        F.sum("depth_km").alias("sum_depth"),
        F.count("depth_km").alias("depth_count"),
    ]


def window_kpis(events: DataFrame, views: DataFrame) -> DataFrame:
    """Per view: event count, max and mean magnitude, mean depth of its display window."""
    views = with_display_bound(views)
    lookbacks = _numbered(views.select("lower").distinct(), [])
    partials = _with_interval(_pruned(events, lookbacks).select("event_time", "magnitude", "depth_km"), lookbacks, []).groupBy(
        "interval").agg(*_kpi_partials())
    totals = _running(partials, [], event_count=F.sum, max_magnitude=F.max, sum_magnitude=F.sum, mag_count=F.sum,
                      sum_depth=F.sum, depth_count=F.sum)
    stats = _each_lookback(totals).join(lookbacks, "index").select(
        "lower", "event_count", "max_magnitude",
        (F.col("sum_magnitude") / F.col("mag_count")).alias("avg_magnitude"),
        (F.col("sum_depth") / F.col("depth_count")).alias("avg_depth_km")).checkpoint()
    # One row per distinct look-back, size-checked before broadcast.
    out = join_checked(views.select("view_id", "lower"), stats, "lower", "left")
    return out.select(
        "view_id", F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        "max_magnitude", "avg_magnitude", "avg_depth_km",
    )


# ---------------------------------------------------------------- swarms

def _grid_tagged(events: DataFrame, radii: dict[float, int]) -> DataFrame:
    """Every event once per cell size whose earliest look-back (``radii``: cell size to microseconds)
    it lies in, with its cell indexes; the grid of each size is computed once, on the driver."""
    in_use = F.array(*[
        F.struct(F.lit(r).alias("radius_km"), F.lit(grid_size(r)).alias("grid"), F.lit(start).cast("long").alias("start"))
        for r, start in sorted(radii.items())])
    sizes = F.explode(F.filter(in_use, lambda size: size["start"] <= F.unix_micros("event_time")))
    tagged = events.select("event_time", "latitude", "longitude", "magnitude", sizes.alias("_size"))
    return tagged.select(
        F.col("_size.radius_km").alias("radius_km"), "event_time",
        cell_index(F.col("latitude"), F.col("_size.grid")).alias("lat_index"),
        cell_index(F.col("longitude"), F.col("_size.grid")).alias("lon_index"),
        magnitude_micros(F.col("magnitude")).alias("_mag_micros"),
    )


def swarm_cells(events: DataFrame, views: DataFrame) -> DataFrame | None:
    """Per view, the cells with at least the view's minimum events in its swarm
    look-back, as merged partials (None when no render has a cell size).

    Totals below the smallest minimum in use with their cell size are dropped before they
    are handed to the look-backs, so what is handed out is close to the result.
    """
    views = with_swarm_bound(views).withColumn("radius_km", F.col("swarm_radius_km").cast("double"))
    thresholds = views.where("radius_km is not null").groupBy("radius_km").agg(
        F.min("swarm_min_events").alias("_least"), F.unix_micros(F.min("lower")).alias("_start"))
    in_use = thresholds.collect()
    if not in_use:
        return None
    lookbacks = _numbered(views.where("radius_km is not null").select("lower", "radius_km").distinct(), ["radius_km"])
    tagged = _grid_tagged(_pruned(events, lookbacks), {r["radius_km"]: r["_start"] for r in in_use})
    cell = ["radius_km", "lat_index", "lon_index"]
    partials = cell_partials(_with_interval(tagged, lookbacks, ["radius_km"]), [*cell, "interval"])
    totals = _running(partials, cell, event_count=F.sum, mag_count=F.sum, max_micros=F.max, sum_micros=F.sum,
                      first_time=F.min, last_time=F.max)
    # One row per cell size: a bounded broadcast.
    dense = totals.join(F.broadcast(thresholds.drop("_start")), "radius_km").where("event_count >= _least").drop("_least")
    merged = _each_lookback(dense).join(lookbacks, ["radius_km", "index"]).drop("index").checkpoint()
    per_view = views.select("view_id", "lower", "radius_km", "swarm_min_events").join(merged, ["lower", "radius_km"])
    return per_view.where(F.col("event_count") >= F.col("swarm_min_events"))


def window_swarms(events: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and cell with at least the view's minimum events in its swarm
    look-back: centre, statistics and zone radius, ranked within the view."""
    cells = swarm_cells(events, views)
    if cells is None:
        return views.sparkSession.createDataFrame(
            [], "view_id long, rank long, latitude double, longitude double, event_count long, "
                "max_magnitude double, avg_magnitude double, duration_minutes long, zone_radius_m long")
    grid = grid_size_col(F.col("radius_km"))
    swarms = cells.select(
        "view_id",
        cell_centre(F.col("lat_index"), grid).alias("latitude"),
        cell_centre(F.col("lon_index"), grid).alias("longitude"),
        F.col("event_count").cast("long").alias("event_count"),
        max_tenths(F.col("max_micros")).alias("max_magnitude"),
        mean_tenths(F.col("sum_micros"), F.col("mag_count")).alias("avg_magnitude"),
        duration_minutes(F.col("first_time"), F.col("last_time")).alias("duration_minutes"),
        (F.col("radius_km") * 1000).cast("long").alias("zone_radius_m"),
    )
    rank = F.row_number().over(Window.partitionBy("view_id").orderBy(
        F.col("event_count").desc(), F.col("latitude").asc(), F.col("longitude").asc()))
    return swarms.select("view_id", rank.cast("long").alias("rank"), *[c for c in swarms.columns if c != "view_id"])


def swarm_counts(events: DataFrame, views: DataFrame) -> DataFrame:
    """Per view with at least one swarm cell: how many (no centres, no ranking)."""
    cells = swarm_cells(events, views)
    if cells is None:
        return views.sparkSession.createDataFrame([], "view_id long, active_swarms long")
    return cells.groupBy("view_id").agg(F.count(F.lit(1)).alias("active_swarms"))


# ---------------------------------------------------------------- histogram

def window_histograms(events: DataFrame, views: DataFrame, nbins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per view and non-empty magnitude bin of its display window.

    Equal magnitudes of an interval are counted first. Their range gives each look-back's width, and
    they are then binned once per distinct width in use (at most a few dozen: widths are 1, 2 or 5 x 10^k).
    """
    views = with_display_bound(views)
    lookbacks = _numbered(views.select("lower").distinct(), [])
    finite = _pruned(events, lookbacks).select("event_time", WideBins.units(F.col("magnitude")).alias("magnitude")).where(
        "magnitude is not null")
    counted = _with_interval(finite, lookbacks, []).groupBy("interval", "magnitude").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    bins = bins_for(counted.agg(F.max(F.abs("magnitude"))).first()[0])
    counted = counted.withColumn("u", bins.units(F.col("magnitude")))
    ranges = _running(counted.groupBy("interval").agg(F.min("u").alias("lo"), F.max("u").alias("hi")), [], lo=F.min, hi=F.max)
    widths = _each_lookback(ranges).select("index", bins.width(F.col("lo"), F.col("hi"), F.lit(nbins)).alias("w")).checkpoint()
    in_use = sorted(r["w"] for r in widths.select("w").distinct().collect())
    if not in_use:
        return views.sparkSession.createDataFrame(
            [], "view_id long, bin_start double, bin_end double, event_count long")
    binned = counted.select("interval", "u", "n", F.explode(F.array(*[F.lit(w) for w in in_use])).alias("w")).groupBy(
        "interval", "w", bins.index(F.col("u"), F.col("w")).alias("bin")).agg(F.sum("n").alias("event_count"))
    totals = _each_lookback(_running(binned, ["w", "bin"], event_count=F.sum))
    per_bin = totals.join(widths, ["index", "w"]).join(lookbacks, "index").select("lower", "w", "bin", "event_count").checkpoint()
    start, end = bins.edges(F.col("bin"), F.col("w"))
    return views.select("view_id", "lower").join(per_bin, "lower").select(
        "view_id", start.alias("bin_start"), end.alias("bin_end"),
        F.col("event_count").cast("long").alias("event_count"))


# ---------------------------------------------------------------- recent rows

def shown_events(events: DataFrame, views: DataFrame) -> DataFrame:
    """The events that at least one render's display window shows."""
    return since(events, _earliest(with_display_bound(views)))


def window_recent(events: DataFrame, views: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Per view, the n newest events of its display window with their rank.

    Only events at or after the earliest lower bound can appear, so the scan
    is pruned to those partitions before the global top-n.
    """
    bounds = with_display_bound(views).select("view_id", "lower")
    start = _earliest(bounds)
    recent = events.where(F.col("event_time") >= start)
    if "event_date" in events.columns:
        recent = recent.where(F.col("event_date") >= F.to_date(start))
    top = recent.orderBy(*newest_first_order()).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*newest_first_order())).cast("long").alias("rank"),
        "event_id", "event_time", time_label(F.col("event_time")).alias("time_label"),
        "magnitude", "depth_km", "place", "tsunami",
    )
    # ``ranked`` holds at most n rows: a bounded broadcast for a range condition.
    joined = bounds.join(F.broadcast(ranked), F.col("event_time") >= F.col("lower"))
    return joined.select("view_id", "rank", "event_id", "time_label", "magnitude", "depth_km", "place", "tsunami")
