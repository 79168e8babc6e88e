"""Time conversions: feed epoch milliseconds, message ISO text, display labels."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with microseconds and a numeric offset, as the producer writes it.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
# Display label: UTC time cut (not rounded) to whole seconds.
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"

MICROS_PER_HOUR = 3_600_000_000
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
# A date, a time and an offset; anything less isn't an instant.
INSTANT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def epoch_ms_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant); null outside the years 1 to 9999."""
    return F.when(ms.between(*EPOCH_MS_RANGE), F.timestamp_millis(ms))


def parse_event_time(text: Column) -> Column:
    """ISO 8601 text with an offset ('Z', '+00:00', '+02:00') to a timestamp; null when invalid."""
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))


def iso_instant(ts: Column) -> Column:
    """Timestamp to ISO 8601 text in UTC; needs the session time zone set to UTC."""
    return F.date_format(ts, ISO_INSTANT_PATTERN)


def time_label(ts: Column) -> Column:
    """Display label 'yyyy-MM-dd HH:mm:ss', cut to whole seconds."""
    return F.date_format(ts, LABEL_PATTERN)


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch (floor), used to pre-aggregate by time."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def resolve_as_of(as_of: datetime | str | None) -> datetime:
    """A report clock: the given instant, or the current time when ``None``.

    Naive datetimes and strings are taken as UTC.
    """
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def lookback_start(as_of: datetime | str | None, hours: float) -> Column:
    """Inclusive lower bound ``as_of - hours`` as a timestamp literal (constant-folded)."""
    start = resolve_as_of(as_of)
    micros = int(start.timestamp()) * 1_000_000 + start.microsecond - int(round(hours * MICROS_PER_HOUR))
    return F.timestamp_micros(F.lit(micros))
