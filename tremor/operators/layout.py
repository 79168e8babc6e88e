"""The event table laid out for lookups by time, place and magnitude."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 12  # of each dimension


def _scaled(value: Column, low: float, high: float) -> Column:
    """``value`` as one of 2 ** BITS steps between ``low`` and ``high``; what lies beyond counts as the end."""
    step = F.floor((value - low) * ((1 << BITS) / (high - low)))
    return F.coalesce(F.least(F.greatest(step, F.lit(0)), F.lit((1 << BITS) - 1)), F.lit(0)).cast("long")


def place_and_magnitude_key() -> Column:
    """A place on a Z-shaped curve through latitude, longitude and magnitude: events near each other in all three
    are mostly near each other along it, so a file that holds a stretch of it covers a small box."""
    dimensions = [_scaled(F.col("latitude"), -90, 90), _scaled(F.col("longitude"), -180, 180), _scaled(F.col("magnitude"), -1, 10)]
    # Bit b of dimension d goes to bit 3 * b + d.
    parts = [F.shiftleft(F.shiftright(v, b).bitwiseAND(F.lit(1)), 3 * b + d) for d, v in enumerate(dimensions) for b in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def compact_events(events: DataFrame, path: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Write ``events`` anew to the new folder ``path``, unchanged, in few large files; return them as stored.

    The table is partitioned by ``event_date``. A date of more than ``rows_per_file`` events gets several files, each for a
    stretch of :func:`place_and_magnitude_key`, so a lookup by area or magnitude skips most of them by their
    statistics; within a file, events are in the same order, so it skips row groups too."""
    spark = events.sparkSession
    n_files = max(1, -(-events.count() // rows_per_file))
    laid = events.withColumn("_key", place_and_magnitude_key())
    # A range of dates and stretches for each task: dates with few events share one, large dates take several.
    (laid.repartitionByRange(n_files, "event_date", "_key").sortWithinPartitions("event_date", "_key").drop("_key")
     .write.partitionBy("event_date").parquet(path))
    return spark.read.schema(events.schema).parquet(path).select(*events.columns)
