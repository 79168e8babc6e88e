"""Medians and high percentiles of any look-back, from an hourly rollup.

Quantiles can't be added up, but sketches of them can be merged. The rollup holds a sketch
of magnitudes and one of depths for each hour, and for each block of 2, 4, 8 ... hours, so a look-back merges a
few blocks, however long it is, and reads events only of the hour in which it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.time import hour_bucket
from tremor.operators.history import blocks_of
from tremor.operators.joins import join_checked
from tremor.operators.replay import with_display_bound
from tremor.operators.window import since

# Size of the sketches. With 1,000 a quantile's rank is off by about 0.3 % of the values at most (99 % confidence),
# and sketches of up to about as many values are exact.
SKETCH_SIZE = 1000
LEVELS = 16  # blocks of up to 2 ** 15 hours, nearly four years


def _sketches() -> list[Column]:
    return [F.count(F.lit(1)).alias("event_count"), F.count("depth_km").alias("depth_count"),
            F.kll_sketch_agg_double("magnitude", SKETCH_SIZE).alias("magnitudes"),
            F.kll_sketch_agg_double("depth_km", SKETCH_SIZE).alias("depths")]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), F.sum("depth_count").alias("depth_count"),
        F.kll_merge_agg_double("magnitudes", SKETCH_SIZE).alias("magnitudes"),
        F.kll_merge_agg_double("depths", SKETCH_SIZE).alias("depths"))


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Counts and quantile sketches by ``level`` and ``block``: block n of level k holds the 2 ** k hours from hour n * 2 ** k
    since 1970. Level 0 is the hours themselves. New hours can be added, and those of several tables merged."""
    hours = events.groupBy(hour_bucket(F.col("event_time")).alias("hour")).agg(*_sketches())
    sizes = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("hour", k).alias("block")) for k in range(LEVELS)]))
    return _merged(hours.withColumn("_b", sizes).select("*", "_b.*"), "level", "block")


def window_quantiles(rollup: DataFrame, events: DataFrame, views: DataFrame) -> DataFrame:
    """Per view, over its display window: ``event_count`` (exact), ``magnitude_p50``, ``magnitude_p95`` and ``depth_p50``, each a value
    that occurs there; null without values."""
    views = with_display_bound(views).select("view_id", "lower")
    lookbacks = views.select("lower").distinct().withColumn("hour", hour_bucket(F.col("lower")))
    earliest, last = lookbacks.agg(F.min(F.unix_micros("lower")), F.max("hour")).first()
    if earliest is None:
        return views.sparkSession.createDataFrame(
            [], "view_id long, event_count long, magnitude_p50 double, magnitude_p95 double, depth_p50 double")
    # No look-back ends: the blocks of the top level that follow the latest bound lie within all of them.
    top = LEVELS - 1
    first_common = (last >> top) + 1
    common = [r.block for r in rollup.where((F.col("level") == top) & (F.col("block") >= first_common)).select("block").collect()]
    shared = F.array(*[F.struct(F.lit(top).alias("level"), F.lit(b).cast("long").alias("block")) for b in common]).cast(
        "array<struct<level:int,block:bigint>>")
    ranges = lookbacks.select("lower", F.explode(F.concat(
        blocks_of(F.col("hour") + 1, F.lit(first_common << top).cast("long"), LEVELS), shared)).alias("_b")).select("lower", "_b.*")
    pieces = [join_checked(rollup, ranges, ["level", "block"])]
    # An event meets only the look-backs that begin in its own hour.
    begun = since(events, F.timestamp_micros(F.lit(earliest))).withColumn("hour", hour_bucket(F.col("event_time")))
    pieces.append(join_checked(begun.select("hour", "event_time", "magnitude", "depth_km"), lookbacks, "hour").where(
        "event_time >= lower").groupBy("lower").agg(*_sketches()))
    columns = ["lower", "event_count", "depth_count", "magnitudes", "depths"]
    found = _merged(pieces[0].select(columns).union(pieces[1].select(columns)), "lower")

    def quantile(sketch: str, count: str, rank: float) -> Column:
        return F.when(F.col(count) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

    return views.join(found, "lower", "left").select(
        "view_id", F.coalesce("event_count", F.lit(0)).alias("event_count"),
        quantile("magnitudes", "event_count", 0.5).alias("magnitude_p50"), quantile("magnitudes", "event_count", 0.95).alias("magnitude_p95"),
        quantile("depths", "depth_count", 0.5).alias("depth_p50"))
