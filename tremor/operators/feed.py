"""Feed snapshots to flat events.

A snapshot is one fetched GeoJSON document. Its ``features`` array is parsed
with each element kept as raw JSON text (so rejected features can be shown
verbatim), exploded with its array position, and flattened into the twelve
event fields. Arrival order is (fetched_at, snapshot_id, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.codec import is_json, parse_json
from tremor.functions.feature import split_coordinates, tsunami_flag
from tremor.functions.time import epoch_ms_to_time
from tremor.operators.copies import drop_stored_copies
from tremor.schemas import FEATURE_SCHEMA, FEED_DOCUMENT_SCHEMA, REQUIRED_FIELDS, STRICT_JSON

ARRIVAL_ORDER = ["fetched_at", "snapshot_id", "position"]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: rows landed twice are identical copies; only
    those are deduplicated (see :mod:`tremor.operators.copies`)."""
    return drop_stored_copies(snapshots.select("snapshot_id", "fetched_at", "body"), ["snapshot_id"])


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """Adds ``parsed`` (the body is valid JSON) and ``features`` (each element's
    JSON text; null without such an array or when the body isn't valid).

    The body is parsed once, by a generator (``inline`` of a one-element
    array), so later filters and projections cannot copy the parse.
    """
    keep = [c for c in snapshots.columns if c != "body"]
    docs = snapshots.select(*keep, "body", F.inline(parse_json(F.col("body"), FEED_DOCUMENT_SCHEMA)))
    # A number or a list is valid JSON too, though no feed document.
    parsed = F.when(F.col("_end").isNotNull(), True).otherwise(is_json(F.col("body")))
    return docs.select(*keep, parsed.alias("parsed"), F.transform("features", lambda f: F.to_json(f)).alias("features"))


def explode_features(snapshots: DataFrame) -> DataFrame:
    """One row per feature: snapshot_id, fetched_at, position (0-based),
    feature_json. Invalid bodies and bodies without features give no rows.

    ``posexplode_outer`` plus a filter on its output, rather than
    ``posexplode``: the latter makes the optimizer add a ``size(features) > 0``
    filter below the generator, which parses every document a second time.
    """
    docs = parse_documents(snapshots)
    exploded = docs.select(
        "snapshot_id", "fetched_at",
        F.posexplode_outer("features").alias("position", "feature_json"),
    )
    return exploded.where(F.col("position").isNotNull())


def flatten_features(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Features to flat events, keeping the ``keep`` columns in front. Each
    feature is parsed once (a generator over the parsed struct)."""
    keep = keep if keep is not None else [c for c in features.columns if c != "feature_json"]
    parsed = features.select(*keep, F.inline(F.array(F.from_json(F.col("feature_json"), FEATURE_SCHEMA, STRICT_JSON))))
    p = F.col("properties")
    coords = split_coordinates(F.col("geometry")["coordinates"])
    return parsed.select(
        *keep,
        F.col("id").alias("event_id"),
        p["mag"].alias("magnitude"),
        p["place"].alias("place"),
        epoch_ms_to_time(p["time"]).alias("event_time"),
        coords["latitude"].alias("latitude"),
        coords["longitude"].alias("longitude"),
        coords["depth_km"].alias("depth_km"),
        p["alert"].alias("alert"),
        tsunami_flag(p["tsunami"]).alias("tsunami"),
        p["sig"].alias("sig"),
        p["magType"].alias("mag_type"),
        p["title"].alias("title"),
    )


def reject_reason(fields: list[str] = REQUIRED_FIELDS) -> Column:
    """Name of the first null required field, or null when the row is complete."""
    expr = None
    for name in fields:
        expr = F.when(F.col(name).isNull(), F.lit(name)) if expr is None else expr.when(
            F.col(name).isNull(), F.lit(name))
    return expr


def is_complete(fields: list[str] = REQUIRED_FIELDS) -> Column:
    cond = None
    for name in fields:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return cond


def first_occurrence(events: DataFrame, order: list[str], payload: list[str], key: str = "event_id") -> DataFrame:
    """The first row of each non-null ``key`` in ``order`` (first-seen wins).

    One shuffle on the key; the minimum is taken map-side first, so an id
    repeated across thousands of snapshots is collapsed before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    first = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_first"))
    cols = list(dict.fromkeys(order + payload))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols if c != key])
