"""Declustering: telling aftershocks from background activity.

An event covers those that follow it nearby: the greater its magnitude, the farther and the longer.
The strongest event that covers another one is its parent, and the mainshock is where parents end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from tremor.operators.sequence import with_sequence

MICROS_PER_DAY = 86_400_000_000
# The windows are measured for magnitudes up to about 9. Anything beyond 10 reaches as far as 10.
MOST, LEAST = 10, -2
# How many of the strongest events are offered as parents first, and how many times as many follow each time.
FIRST_OFFERED, GROWTH = 64, 8


def reach_km(magnitude: Column) -> Column:
    """Radius of the aftershock zone (Gardner and Knopoff's window)."""
    return F.pow(F.lit(10.0), F.lit(0.1238) * F.least(magnitude, F.lit(float(MOST))) + F.lit(0.983))


def reach_micros(magnitude: Column) -> Column:
    """Duration of the aftershock sequence in microseconds (the same authors' window)."""
    m = F.least(magnitude, F.lit(float(MOST)))
    days = F.when(m >= 6.5, F.lit(0.032) * m + F.lit(2.7389)).otherwise(F.lit(0.5409) * m - F.lit(0.547))
    return F.pow(F.lit(10.0), days) * F.lit(float(MICROS_PER_DAY))


def _blocks(name: str, low: Column, high: Column, size: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size))).alias(name)


def covering_pairs(stronger: DataFrame, events: DataFrame, bands: range) -> DataFrame:
    """Each of ``events`` with each of ``stronger`` that covers it and ranks before it. ``bands`` are the whole magnitudes of ``stronger``.

    Both sides meet in blocks of space and time as large as the reach of a magnitude band. Space is cut into cubes through
    the globe, so that neither 180 degrees nor the poles are an edge. A covering event goes to all blocks that it
    reaches (mostly 2 along each axis), the others to a single block for each band."""
    band = F.col("band").cast("double")
    edge, span = reach_km(band + 1) * 2, reach_micros(band + 1)
    axes = ["x", "y", "z"]
    offered = stronger.select(
        F.col("rank").alias("parent"), F.col("event_id").alias("parent_id"), F.col("at").alias("since"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *axes,
        reach_km(F.col("magnitude")).alias("km"), reach_micros(F.col("magnitude")).alias("micros"),
        F.greatest(F.floor(F.least("magnitude", F.lit(float(MOST)))), F.lit(LEAST)).cast("int").alias("band"))
    for axis in axes:  # a thousandth of a kilometre more, for rounding
        around = F.col("km") + F.lit(0.001)
        offered = offered.select("*", _blocks(f"b{axis}", F.col(axis) - around, F.col(axis) + around, edge))
    offered = offered.select("*", _blocks("bt", F.col("since"), F.col("since") + F.col("micros") + 1, span)).drop(*axes)
    placed = events.select("rank", "at", "latitude", "longitude", *axes, F.explode(F.array(*map(F.lit, bands))).alias("band"))
    placed = placed.select("rank", "at", "latitude", "longitude", "band",
                           *[F.floor(F.col(axis) / edge).alias(f"b{axis}") for axis in axes], F.floor(F.col("at") / span).alias("bt"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    near = placed.join(offered, ["band", "bx", "by", "bz", "bt"]).where(
        (F.col("parent") < F.col("rank")) & F.col("at").between(F.col("since"), F.col("since") + F.col("micros")))
    return near.select("rank", "parent", "parent_id", "km", distance.alias("distance_km")).where("distance_km <= km")


def _parents(ranked: DataFrame) -> DataFrame | None:
    """``rank``, ``parent``, ``parent_id`` and ``distance_km`` of every event that has a parent.

    The strongest events are offered first, then the next eight times as many, and so on, always to those that
    still have no parent. An event that many others cover nearly always finds a parent early, so
    the pairs grow with the events, however densely these lie."""
    found, waiting, start, end = None, ranked, 0, FIRST_OFFERED
    while not waiting.isEmpty():
        offered = ranked.where(F.col("rank").between(start + 1, end))
        weakest, strongest = offered.agg(F.min("magnitude"), F.max("magnitude")).first()
        bands = range(*(int(max(min(m, MOST), LEAST) // 1) + more for m, more in ((weakest, 0), (strongest, 1))))
        best = covering_pairs(offered, waiting, bands).groupBy("rank").agg(
            F.min(F.struct("parent", "parent_id", "distance_km")).alias("best")).select("rank", "best.*").checkpoint()
        found = best if found is None else found.union(best)
        waiting = waiting.where(F.col("rank") > end).join(best, "rank", "left_anti").checkpoint()
        start, end = end, end * GROWTH
    return found


def aftershock_sequences(events: DataFrame) -> DataFrame:
    """Every event with its parent, the distance to it, and its mainshock (itself, if it has no parent).

    Of two events the one of greater magnitude is stronger, on a tie the earlier one, then the one with the smaller id."""
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    strength = [F.col("magnitude").desc(), F.col("event_time"), F.col("event_id")]
    ranked = with_sequence(events.select("event_id", "magnitude", "event_time", "latitude", "longitude"), strength, "rank").select(
        "rank", "event_id", "magnitude", F.unix_micros("event_time").alias("at"), "latitude", "longitude",
        *[(c * F.lit(EARTH_RADIUS_KM)).alias(name) for name, c in (("x", x), ("y", y), ("z", z))]).checkpoint()
    found = _parents(ranked)
    if found is None:
        nothing = F.lit(None).cast("string")
        return ranked.select("event_id", nothing.alias("parent_id"), nothing.alias("mainshock_id"), F.lit(None).cast("double").alias("distance_km"))
    # Each turn doubles how far up an event looks, until all look at an event without a parent.
    tops, moving = found.select("rank", F.col("parent").alias("top"), F.col("parent_id").alias("top_id")), True
    while moving:
        above = tops.select(F.col("rank").alias("top"), F.col("top").alias("next"), F.col("top_id").alias("next_id"))
        step = tops.join(above, "top", "left").select(
            "rank", F.coalesce("next", "top").alias("top"), F.coalesce("next_id", "top_id").alias("top_id"),
            F.col("next").isNotNull().alias("moved")).checkpoint()
        tops, moving = step.drop("moved"), not step.where("moved").isEmpty()
    return ranked.select("rank", "event_id").join(found, "rank", "left").join(tops, "rank", "left").select(
        "event_id", "parent_id", F.coalesce("top_id", "event_id").alias("mainshock_id"), "distance_km")
