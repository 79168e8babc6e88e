"""Topic records to typed events.

A value is read as UTF-8 JSON with the fixed message schema. A value that is
not a JSON object (cut off, followed by other text, invalid UTF-8, null) decodes to all
nulls and the record stays; a missing key, a JSON null or a value of the wrong
JSON type nulls that field alone (the string "x" for a magnitude, 3.5 for
``sig``, 0 or 1 for ``tsunami``). Arrival order is (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.codec import parse_json
from tremor.functions.time import parse_event_time
from tremor.operators.copies import drop_stored_copies
from tremor.schemas import EVENT_FIELDS, MESSAGE_SCHEMA, REQUIRED_FIELDS

RECORD_KEY = ["partition", "offset"]
FLOAT32_FIELDS = ["magnitude", "latitude", "longitude", "depth_km"]


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (partition, offset): records exported twice are identical
    copies; only those are deduplicated (see :mod:`tremor.operators.copies`)."""
    return drop_stored_copies(records.select(*(columns or RECORD_KEY + ["value"])), RECORD_KEY)


def value_text(value: Column) -> Column:
    """The value as UTF-8 text; null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parsed_value(value: Column) -> Column:
    """The record value parsed with the message schema, as an array of one struct
    (all-null fields when the value is not a JSON object)."""
    return parse_json(value_text(value), MESSAGE_SCHEMA)


def typed_fields(float32: bool = False) -> list[Column]:
    """The twelve event fields typed from the raw parsed columns."""
    cols = []
    for name in EVENT_FIELDS:
        c = F.col(name)
        if name == "event_time":
            c = parse_event_time(c)
        elif float32 and name in FLOAT32_FIELDS:
            # The nearest 32-bit float, widened back to double unchanged.
            c = c.cast("float").cast("double")
        cols.append(c.alias(name))
    return cols


def decode_messages(records: DataFrame, keep: list[str] | None = None, float32: bool = False) -> DataFrame:
    """Records to (keep columns..., twelve event fields).

    The value is parsed once, by a generator (``inline`` of a one-element
    array): filters on the decoded fields stay above it instead of being
    pushed down as copies of the parse, one per predicate.
    """
    keep = RECORD_KEY if keep is None else keep
    parsed = records.select(*keep, F.inline(parsed_value(F.col("value"))))
    return parsed.select(*keep, *typed_fields(float32))


def is_malformed() -> Column:
    """No id or no magnitude: dropped without a reason."""
    return F.col("event_id").isNull() | F.col("magnitude").isNull()


def rejection(fields: list[str] = REQUIRED_FIELDS[2:]) -> Column:
    """First null of event_time, latitude, longitude; null when the record is valid."""
    expr = None
    for name in fields:
        expr = F.when(F.col(name).isNull(), F.lit(name)) if expr is None else expr.when(
            F.col(name).isNull(), F.lit(name))
    return expr


def is_valid() -> Column:
    cond = None
    for name in REQUIRED_FIELDS:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return cond


def first_valid(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The first valid record of each event_id in (partition, offset) order.

    One shuffle on the id; the minimum is taken map-side first, so an id that
    was republished many times is collapsed before the shuffle.
    """
    extra = extra or []
    packed = F.struct(*[F.col(c) for c in RECORD_KEY], *[F.col(c) for c in EVENT_FIELDS + extra])
    first = decoded.where(is_valid()).groupBy("event_id").agg(F.min(packed).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in RECORD_KEY + EVENT_FIELDS + extra])
