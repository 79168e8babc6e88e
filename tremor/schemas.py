"""Schemas of the feed documents, topic messages and the event table."""

from __future__ import annotations

from pyspark.sql import types as T

# JSON as the standard defines it: no NaN, no single quotes.
STRICT_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# One GeoJSON feature as the feed publishes it; unknown keys are ignored.
FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("alert", T.StringType()),
        T.StructField("tsunami", T.StringType()),  # its JSON text: 0, 1, true and others occur
        T.StructField("sig", T.IntegerType()),
        T.StructField("magType", T.StringType()),
        T.StructField("title", T.StringType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

# A feed document, read only as far as its features: as variants, these keep
# their values whatever their types, so that rejected ones can be reported.
FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.VariantType())),
])

# The columns of a landed snapshot, as the snapshot table stores them.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The twelve flat event fields, in message order.
EVENT_FIELDS = [
    "event_id", "magnitude", "place", "event_time", "latitude", "longitude",
    "depth_km", "alert", "tsunami", "sig", "mag_type", "title",
]

# One topic message: keyless UTF-8 JSON, event_time as ISO 8601 text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth_km", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("tsunami", T.BooleanType()),
    T.StructField("sig", T.IntegerType()),
    T.StructField("mag_type", T.StringType()),
    T.StructField("title", T.StringType()),
])

# Records as a topic source returns them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The flat event, typed.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth_km", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("tsunami", T.BooleanType()),
    T.StructField("sig", T.IntegerType()),
    T.StructField("mag_type", T.StringType()),
    T.StructField("title", T.StringType()),
])

# The stored event table: insert-only, keyed on event_id, partitioned by the
# UTC date of event_time.
STORE_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# Required (NOT NULL) event fields, in the order a reject reason names them.
REQUIRED_FIELDS = ["event_id", "magnitude", "event_time", "latitude", "longitude"]

# The dashboard's render log.
VIEW_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("viewed_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("time_window", T.StringType()),
    T.StructField("auto_refresh", T.BooleanType()),
    T.StructField("refresh_secs", T.IntegerType()),
    T.StructField("swarm_min_events", T.IntegerType()),
    T.StructField("swarm_radius_km", T.IntegerType()),
    T.StructField("swarm_window_h", T.IntegerType()),
])
