"""The event topic: reading records and writing keyless JSON messages.

The production transport is Kafka (``format: kafka``; the connector package
must be on the classpath). Offline, a folder of parquet files with the same
record columns (key, value, topic, partition, offset, timestamp, ...) stands
in for the topic, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.codec import encode_message_bytes
from tremor.schemas import TOPIC_RECORD_SCHEMA


# What a micro-batch takes at most, unless the source says otherwise: the first one
# would take the whole topic.
MAX_OFFSETS = 1_000_000
MAX_BYTES = 256 * 1024 * 1024  # of landed files, compressed


def read_messages(spark: SparkSession, source: dict, streaming: bool = False) -> DataFrame:
    """Topic records from ``source``.

    ``{"format": "kafka", "bootstrap": ..., "topic": ...}`` subscribes from the
    earliest offset and tolerates offsets lost to retention.
    ``{"format": "parquet", "path": ...}`` reads a folder of landed records.
    ``max_offsets_per_trigger`` bounds a micro-batch from Kafka, ``max_bytes_per_trigger`` or
    ``max_files_per_trigger`` one from a folder.
    """
    fmt = source.get("format", "parquet")
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", source["bootstrap"])
                  .option("subscribe", source["topic"])
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if streaming:
            reader = reader.option("maxOffsetsPerTrigger", str(source.get("max_offsets_per_trigger", MAX_OFFSETS)))
        return reader.load()
    reader = reader.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if streaming:
        reader = reader.option("maxFileAge", "36500d")  # records count however late their file lands
        if "max_files_per_trigger" in source:
            reader = reader.option("maxFilesPerTrigger", str(source["max_files_per_trigger"]))
        else:
            reader = reader.option("maxBytesPerTrigger", str(source.get("max_bytes_per_trigger", MAX_BYTES)))
    return reader.format(fmt).load(source["path"])


def write_messages(messages: DataFrame, target: dict) -> None:
    """Write keyless messages (``key``, ``value`` and optional extra columns).

    ``{"format": "kafka", "bootstrap": ..., "topic": ...}`` produces to the
    topic; ``{"format": "parquet", "path": ...}`` appends to a folder.
    """
    fmt = target.get("format", "parquet")
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", target["bootstrap"])
            .option("topic", target["topic"]).save())
        return
    messages.write.mode("append").format(fmt).save(target["path"])


def publish_events(events: DataFrame, target: dict) -> None:
    """Encode each event (the twelve fields) as one keyless UTF-8 JSON message,
    nulls written out, and write the messages to ``target``."""
    messages = events.select(F.lit(None).cast("binary").alias("key"), encode_message_bytes().alias("value"))
    write_messages(messages, target)
