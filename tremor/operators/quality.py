"""Event quality rules: required fields, constraint checks, defaults, new ids."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.schemas import REQUIRED_FIELDS


class ConstraintViolation(ValueError):
    """Raised by :func:`check_constraints` in fail mode."""


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop rows without an event id or a magnitude (silently, as the stream job does)."""
    return events.dropna(subset=["event_id", "magnitude"])


def first_null(fields: list[str] = REQUIRED_FIELDS):
    """Name of the first null field of ``fields``, or null."""
    expr = None
    for name in fields:
        expr = F.when(F.col(name).isNull(), F.lit(name)) if expr is None else expr.when(
            F.col(name).isNull(), F.lit(name))
    return expr


def check_constraints(events: DataFrame, on_invalid: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split events into (valid, rejected) by the table's NOT NULL rules.

    ``rejected`` carries ``reject_reason``, the first null required field.
    With ``on_invalid="fail"`` any rejected row raises instead (one bounded
    ``limit(1)`` probe), as a table that refuses the whole batch would.
    """
    tagged = events.withColumn("reject_reason", first_null())
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    if on_invalid == "fail":
        bad = rejected.limit(1).collect()
        if bad:
            raise ConstraintViolation(f"required field {bad[0]['reject_reason']} is null for {bad[0]['event_id']!r}")
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    return valid, rejected


def apply_defaults(events: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Stamp the insert time (one value for the whole batch) and the event_date
    partition; a missing tsunami column defaults to false, a null stays null."""
    stamp = ingested_at or datetime.now(timezone.utc)
    out = events
    if "tsunami" not in out.columns:
        out = out.withColumn("tsunami", F.lit(False))
    return (out.withColumn("ingested_at", F.lit(stamp).cast("timestamp"))
            .withColumn("event_date", F.to_date("event_time")))


def new_events(batch: DataFrame, stored_ids: DataFrame, small_batch: bool) -> DataFrame:
    """Rows of ``batch`` whose event_id is not among ``stored_ids``.

    With a small batch (its size checked by the caller) the batch's ids are
    broadcast into a scan of the stored ids, and the (equally bounded) ids
    found are broadcast into the anti-join: the stored table is never
    shuffled. Otherwise both sides shuffle on event_id.
    """
    ids = batch.select("event_id")
    if small_batch:
        known = stored_ids.join(F.broadcast(ids), "event_id", "left_semi")
        return batch.join(F.broadcast(known), "event_id", "left_anti")
    return batch.join(stored_ids.join(ids, "event_id", "left_semi"), "event_id", "left_anti")
