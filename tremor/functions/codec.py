"""JSON: encoding messages and reading only text that is valid as a whole."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.time import iso_instant
from tremor.schemas import EVENT_FIELDS, STRICT_JSON


def message_struct(event_time_text: bool = True) -> Column:
    """The twelve event fields as a struct, event_time as ISO 8601 text."""
    cols = []
    for name in EVENT_FIELDS:
        if name == "event_time" and event_time_text:
            cols.append(iso_instant(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return F.struct(*cols)


def encode_message() -> Column:
    """One event row as UTF-8 JSON text with all twelve keys, nulls written out."""
    return F.to_json(message_struct(), {"ignoreNullFields": "false"})


def encode_message_bytes() -> Column:
    """:func:`encode_message` as UTF-8 bytes, the topic's value format."""
    return F.encode(encode_message(), "UTF-8")


def _one_value(text: Column, element: str) -> Column:
    """``text`` and a second value as one JSON array, read as an array of ``element``.

    Spark's parser ignores what follows a value. Here a second value follows, a hash of the text, so
    anything between the two is an error, and a text that closes the array itself can't name the hash."""
    marked = F.concat(F.lit("["), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(marked, f"array<{element}>", STRICT_JSON)


def parse_json(text: Column, schema: T.StructType) -> Column:
    """``text`` as an array of one struct, for ``inline``: the fields of ``schema`` and ``_end``.

    The struct is null unless the whole text is one JSON object. A field of the wrong type is null by itself."""
    both = _one_value(text, T.StructType([*schema.fields, T.StructField("_end", T.LongType())]).simpleString())
    return F.transform(F.array(both), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, 1)["_end"] == F.xxhash64(text)), F.get(found, 0)))


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value of any kind."""
    both = _one_value(text, "variant")
    end = F.try_variant_get(F.get(both, 1), "$._end", "long")
    return F.coalesce((F.size(both) == 2) & (end == F.xxhash64(text)), F.lit(False))
