"""What was known about each event, and when.

The topic revises events. Its valid records give each event a chain of versions, each
valid from its record's timestamp until the next one's. A render of the dashboard could only
show the versions of its own time.

A version is visible to the renders of one stretch of time: from when it became known until it was
replaced or left the look-back. With the renders in order, that is a range of their numbers, which is
cut into at most two blocks of each power of two. Versions are aggregated by block, and a render adds up the
blocks it lies in, one of each size. So neither side meets the other row by row, and maxima work like sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.geo import cell_index, grid_size
from tremor.functions.time import MICROS_PER_HOUR
from tremor.operators.messages import is_valid
from tremor.operators.replay import display_hours
from tremor.schemas import EVENT_FIELDS

FIELDS = [c for c in EVENT_FIELDS if c != "event_id"]


def event_versions(decoded: DataFrame) -> DataFrame:
    """``event_id``, ``version`` (from 1), ``valid_from``, ``valid_to`` (null for the last) and the other eleven fields.

    ``decoded`` holds one decoded row per record, with ``partition``, ``offset`` and ``timestamp``. Invalid records don't count;
    of an event's records with equal timestamps the last does. One that repeats the values before it starts no version."""
    last = F.max(F.struct("partition", "offset", F.struct(*FIELDS).alias("values")))
    records = decoded.where(is_valid()).groupBy("event_id", "timestamp").agg(last.alias("_last")).select(
        "event_id", "timestamp", "_last.values")
    in_order = Window.partitionBy("event_id").orderBy("timestamp")
    first = F.row_number().over(in_order) == 1
    changes = records.withColumn("_new", first | ~F.lag("values").over(in_order).eqNullSafe(F.col("values"))).where("_new")
    return changes.select(
        "event_id", F.row_number().over(in_order).cast("long").alias("version"), F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_order).alias("valid_to"), *[F.col("values")[c].alias(c) for c in FIELDS])


def known_periods(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """``event_versions`` and, until an event's first version, its stored row: ``known_from`` (null: always), ``known_to``
    (null: still), ``event_time``, ``latitude``, ``longitude``, ``magnitude`` and ``depth_km``."""
    values = ["event_time", "latitude", "longitude", "magnitude", "depth_km"]
    sent = versions.where("version = 1").select("event_id", F.col("valid_from").alias("known_to"))
    before = stored.select("event_id", F.col("ingested_at").alias("known_from"), *values).join(sent, "event_id", "left").where(
        "known_from is null or known_to is null or known_from < known_to")
    return versions.select(F.col("valid_from").alias("known_from"), F.col("valid_to").alias("known_to"), *values).unionByName(
        before.drop("event_id"))


def _place_among(moments: list[int], inclusive: bool = False) -> Callable[[Column], Column]:
    """A function that says how many of the sorted ``moments`` lie before a time in microseconds (or at it).

    It counts as not deterministic, so that filters on its result don't compute it again."""
    times, side = np.array(moments), "right" if inclusive else "left"

    @F.pandas_udf("int")
    def place(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(times, at.to_numpy(), side=side))

    return place.asNondeterministic()


def _own_place(places: Column, place: Column) -> Column:
    """How many of the few ``places`` lie before ``place``."""
    return F.size(F.filter(places, lambda p: p < place))


def blocks_of(first: Column, end: Column, levels: int) -> Column:
    """The blocks that make up the range from ``first`` to before ``end``: block n of level k begins at n * 2 ** k."""
    found = []
    for k in range(levels):
        a, b = F.shiftright(first + ((1 << k) - 1), k), F.shiftright(end, k)
        found += [F.when((a < b) & (a % 2 == 1), F.struct(F.lit(k).alias("level"), a.alias("block"))),
                  F.when((a < b) & (b % 2 == 1), F.struct(F.lit(k).alias("level"), (b - 1).alias("block")))]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def views_as_known(periods: DataFrame, views: DataFrame) -> DataFrame:
    """Per view: the KPI tiles over what was known at ``viewed_at``, with the view's own windows and swarm settings.

    ``periods``: see :func:`known_periods`. An empty window gives 0 and nulls."""
    # One number for each render: this grows with the render log, not with the events.
    moments = sorted(r[0] for r in views.select(F.unix_micros("viewed_at")).distinct().collect())
    count = len(moments)
    if not count:
        return views.sparkSession.createDataFrame([], "view_id long, event_count long, max_magnitude double, "
                                                      "avg_magnitude double, avg_depth_km double, active_swarms long")
    levels = count.bit_length() + 1
    micros, place_of, place_after = F.unix_micros, _place_among(moments), _place_among(moments, inclusive=True)
    views = views.select(
        "view_id", "viewed_at", display_hours(F.col("time_window")).alias("hours"), "swarm_window_h",
        F.col("swarm_radius_km").cast("double").alias("radius_km"), "swarm_min_events",
        place_of(micros("viewed_at")).alias("place")).checkpoint()

    def blocks_around(place: str, levels: int) -> DataFrame:
        """Each render once for each block that its ``place`` lies in."""
        return views.withColumn("_own", F.explode(F.array(*[F.struct(
            F.lit(k).alias("level"), F.shiftright(place, k).alias("block")) for k in range(levels)]))).select("*", "_own.*")

    # What left the longest look-back before the first render is seen by none.
    longest = views.agg(F.max(F.greatest("hours", "swarm_window_h"))).first()[0]
    recent = periods.where(micros("event_time") >= moments[0] - int(longest) * MICROS_PER_HOUR)
    placed = recent.select(
        "*", place_of(F.coalesce(micros("known_from"), F.lit(moments[0]))).alias("begin"),
        place_of(F.coalesce(micros("known_to"), F.lit(moments[-1] + 1))).alias("end")).where("begin < end").checkpoint()

    def seen_for(rows: DataFrame, hours: str) -> DataFrame:
        """``rows`` that a look-back of so many ``hours`` shows to the renders from ``begin`` to before ``gone``."""
        leaves = micros("event_time") + F.col(hours).cast("long") * MICROS_PER_HOUR
        return rows.withColumn("gone", F.least("end", place_after(leaves))).where("begin < gone")

    def each(name: str) -> Column:  # the settings in use are few: widgets offer them
        return F.explode(F.array(*[F.lit(r[0]) for r in views.select(name).distinct().collect()])).alias(name)

    # Versions that the same renders see are added up before they are dealt to blocks.
    alike = seen_for(placed.select("*", each("hours")), "hours").groupBy("hours", "begin", "gone").agg(
        F.count(F.lit(1)).alias("n"), F.max("magnitude").alias("top"), F.sum("magnitude").alias("magnitudes"),
        F.count("magnitude").alias("n_magnitudes"), F.sum("depth_km").alias("depths"), F.count("depth_km").alias("n_depths"))
    tiles = alike.withColumn("_b", F.explode(blocks_of(F.col("begin"), F.col("gone"), levels))).select("*", "_b.*").groupBy(
        "hours", "level", "block").agg(F.max("top").alias("top"), *[F.sum(c).alias(c) for c in (
            "n", "magnitudes", "n_magnitudes", "depths", "n_depths")])
    shown = blocks_around("place", levels).join(tiles, ["hours", "level", "block"]).groupBy("view_id").agg(
        F.sum("n").alias("event_count"), F.max("top").alias("max_magnitude"),
        (F.sum("magnitudes") / F.sum("n_magnitudes")).alias("avg_magnitude"),
        F.try_divide(F.sum("depths"), F.sum("n_depths")).alias("avg_depth_km"))

    # Few renders share their swarm settings, so each setting numbers its own renders: an event
    # meets only the settings whose renders see it, and the blocks are those of these few.
    setting = ["swarm_window_h", "radius_km"]
    views = views.withColumn("own_place", F.dense_rank().over(Window.partitionBy(*setting).orderBy("place")) - 1).checkpoint()
    offered = views.groupBy(*setting).agg(
        F.min("swarm_min_events").alias("least"), F.collect_set("place").alias("places"),
        F.min("place").alias("first"), F.max("place").alias("last"))
    grids = F.create_map(*[F.lit(x) for r in views.select("radius_km").distinct().collect() for x in (r[0], grid_size(r[0]))])
    offered = offered.withColumn("grid", F.element_at(grids, F.col("radius_km"))).checkpoint()
    most = offered.agg(F.max(F.size("places"))).first()[0]
    windowed = seen_for(placed.select("event_time", "latitude", "longitude", "begin", "end", each("swarm_window_h")), "swarm_window_h")
    met = windowed.alias("e").join(F.broadcast(offered).alias("s"), (F.col("e.swarm_window_h") == F.col("s.swarm_window_h"))
                                   & (F.col("first") < F.col("gone")) & (F.col("last") >= F.col("begin"))).drop(F.col("e.swarm_window_h"))
    ranges = met.select("*", F.inline(F.array(F.struct(_own_place(F.col("places"), F.col("begin")).alias("own_begin"), _own_place(
        F.col("places"), F.col("gone")).alias("own_gone"))))).where("own_begin < own_gone")
    cell = [*setting, "lat_index", "lon_index"]
    tagged = ranges.select(*setting, "least", cell_index(F.col("latitude"), F.col("grid")).alias("lat_index"),
                           cell_index(F.col("longitude"), F.col("grid")).alias("lon_index"), "own_begin", "own_gone")
    alike = tagged.groupBy(*cell, "least", "own_begin", "own_gone").agg(F.count(F.lit(1)).alias("n"))
    own_levels = most.bit_length() + 1
    per_block = alike.withColumn("_b", F.explode(blocks_of(F.col("own_begin"), F.col("own_gone"), own_levels))).select(
        "*", "_b.*").groupBy(*cell, "least", "level", "block").agg(F.sum("n").alias("n"))
    # Cells that never hold enough events for any render with their settings go first.
    enough = per_block.withColumn("_all", F.sum("n").over(Window.partitionBy(*cell))).where("_all >= least").drop("_all", "least")
    swarms = blocks_around("own_place", own_levels).join(enough, [*setting, "level", "block"]).groupBy(
        "view_id", "swarm_min_events", "lat_index", "lon_index").agg(F.sum("n").alias("n")).where("n >= swarm_min_events")
    active = swarms.groupBy("view_id").agg(F.count(F.lit(1)).alias("active_swarms"))
    return views.select("view_id").join(shown, "view_id", "left").join(active, "view_id", "left").fillna(
        0, ["event_count", "active_swarms"])
