"""Topic jobs: decode records, reject bad ones, rebuild and ingest the event table.

Records exported twice (same partition and offset) count once. Arrival order
is (partition, offset); the first valid record of an id wins and later
versions are ignored even when they differ.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.history import event_versions
from tremor.operators.messages import (
    FLOAT32_FIELDS, RECORD_KEY, decode_messages, distinct_records, first_valid, is_malformed,
    is_valid, rejection,
)
from tremor.schemas import EVENT_FIELDS
from tremor.session import configure, new_work_dir
from tremor.sources.store import EventStore, write_quarantine
from tremor.sources.tables import QUAKE_EVENTS, read_events, read_topic, table_path

QUARANTINE_COLUMNS = ["partition", "offset", "event_id", "reason", "value_text"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_topic(spark, tables_dir)


def decoded_records(records: DataFrame) -> DataFrame:
    """One decoded row per distinct record: partition, offset, twelve fields."""
    return decode_messages(distinct_records(records))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record decoded into the twelve typed event fields."""
    return decoded_records(_records(spark, tables_dir))


def message_decode_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode with magnitude and position passed through 32-bit floats, the
    values a stream job that parses them as floats stores (4.1 -> 4.099999904632568)."""
    decoded = decode_messages(distinct_records(_records(spark, tables_dir)), float32=True)
    return decoded.select(*RECORD_KEY, "event_id", *FLOAT32_FIELDS)


def quarantine_of(records: DataFrame) -> DataFrame:
    """Records with an id and a magnitude but no valid time or position."""
    decoded = decode_messages(distinct_records(records), keep=RECORD_KEY + ["value"])
    return decoded.where(~is_malformed()).withColumn("reason", rejection()).where(
        F.col("reason").isNotNull()).select(
        *RECORD_KEY, "event_id", "reason", F.col("value").cast("string").alias("value_text"))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records ingest cannot store for lack of time or position, with the reason."""
    return quarantine_of(_records(spark, tables_dir))


def rebuild_of(records: DataFrame) -> DataFrame:
    """The first valid version of every event id, with its event_date."""
    first = first_valid(decoded_records(records))
    return first.select(*EVENT_FIELDS, F.to_date("event_time").alias("event_date"))


def rebuild_table(records: DataFrame, path: str) -> DataFrame:
    """Write the rebuilt event table, partitioned by event_date, to a path
    that must not exist yet; return it as stored."""
    spark = records.sparkSession
    (rebuild_of(records).sortWithinPartitions("event_date", "event_time")
        .write.mode("errorifexists").partitionBy("event_date").parquet(path))
    return spark.read.parquet(path).select(*EVENT_FIELDS, "event_date")


def message_rebuild(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Rebuild an event table from the topic alone; by default into a new
    folder under the shared checkpoint folder."""
    records = _records(spark, tables_dir)
    return rebuild_table(records, path or new_work_dir(spark, "rebuilt"))


def revisions_of(records: DataFrame) -> DataFrame:
    valid = decoded_records(records).where(is_valid())
    version = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    marker = F.struct("partition", "offset", "magnitude", "event_time")
    per_id = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min(marker).alias("first"),
        F.max(marker).alias("last"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "event_id", F.col("versions").cast("long"), F.col("distinct_versions").cast("long"),
        F.col("first.magnitude").alias("first_magnitude"), F.col("last.magnitude").alias("last_magnitude"),
        F.col("first.event_time").alias("first_event_time"), F.col("last.event_time").alias("last_event_time"),
    )


def message_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id with several valid records: how many, how many differ, first vs last."""
    return revisions_of(_records(spark, tables_dir))


def revised_events(events: DataFrame, records: DataFrame) -> DataFrame:
    """The event table with the newest valid topic version of every event, and the events it lacked.

    ``ingested_at`` stays as stored; added events get the time of this run."""
    newest = F.struct(*RECORD_KEY, *[F.col(c) for c in EVENT_FIELDS])
    last = decoded_records(records).where(is_valid()).groupBy("event_id").agg(F.max(newest).alias("_new"))
    both = events.select("event_id", F.struct(*EVENT_FIELDS, "ingested_at").alias("_old")).join(last, "event_id", "full")
    known = F.col("_new").isNotNull()
    return both.select(
        *[F.when(known, F.col("_new")[c]).otherwise(F.col("_old")[c]).alias(c) for c in EVENT_FIELDS],
        F.when(F.col("_old").isNull(), F.current_timestamp()).otherwise(F.col("_old")["ingested_at"]).alias("ingested_at"),
    ).withColumn("event_date", F.to_date("event_time"))


def event_table_revise(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Write the revised event table, partitioned by event_date, to a new folder (by default
    under the shared checkpoint folder) and return it as stored."""
    path = path or new_work_dir(spark, "revised")
    revised = revised_events(read_events(spark, tables_dir), _records(spark, tables_dir))
    revised.write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return spark.read.schema(revised.schema).parquet(path).select(*revised.columns)


def versions_of(records: DataFrame) -> DataFrame:
    """The version history of every event in ``records``."""
    columns = [*RECORD_KEY, "timestamp"]
    return event_versions(decode_messages(distinct_records(records, [*columns, "value"]), keep=columns))


def event_history(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Write the version history of every event to a new folder (by default under the shared
    checkpoint folder) and return it as stored."""
    path = path or new_work_dir(spark, "history")
    versions_of(_records(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def differences_of(events: DataFrame, records: DataFrame) -> DataFrame:
    """Stored events that differ from the first valid topic version of their id by more than
    32-bit rounding, with the names of the differing fields."""
    record = decode_messages(distinct_records(records, [*RECORD_KEY, "value", "timestamp"]), keep=[*RECORD_KEY, "timestamp"])
    first = first_valid(record, ["timestamp"]).select("event_id", F.struct("*").alias("_sent"))

    def value(side: str, name: str) -> Column:
        field = F.col(side)[name]
        return field.cast("float") if name in FLOAT32_FIELDS else field

    fields = ["magnitude", "place", "event_time", *[c for c in EVENT_FIELDS[4:]]]
    differing = F.filter(F.array(*[
        F.when(~value("_stored", c).eqNullSafe(value("_sent", c)), F.lit(c)) for c in fields]), lambda c: c.isNotNull())
    stored = events.select("event_id", F.struct(*EVENT_FIELDS).alias("_stored"), "ingested_at")
    return stored.join(first, "event_id").select(
        "event_id", differing.alias("differences"), F.col("_sent.partition").alias("partition"),
        F.col("_sent.offset").alias("offset"), F.col("_sent.timestamp").alias("published_at"), "ingested_at",
    ).where(F.size("differences") > 0)


def stored_vs_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events whose values did not come from the topic: rows that entered the table by another path."""
    records = _records(spark, tables_dir)
    return differences_of(read_events(spark, tables_dir), records)


def ingest_audit_of(records: DataFrame, store: EventStore) -> DataFrame:
    """Per partition: received, malformed, rejected, repeated, already stored, inserted."""
    decoded = decoded_records(records).select(
        "partition", "offset", "event_id",
        F.when(is_malformed(), F.lit("malformed"))
        .when(~is_valid(), F.lit("rejected"))
        .otherwise(F.lit("valid")).alias("status"),
    ).persist()
    try:
        firsts = decoded.where(F.col("status") == "valid").groupBy("event_id").agg(
            F.min(F.struct("partition", "offset")).alias("_f")
        ).select("event_id", F.col("_f.partition").alias("partition")).persist()
        stored = store.stored_among(firsts.select("event_id")).withColumn("_stored", F.lit(True))
        first_counts = firsts.join(stored, "event_id", "left").groupBy("partition").agg(
            F.count_if(F.col("_stored").isNotNull()).alias("already_stored"),
            F.count_if(F.col("_stored").isNull()).alias("inserted"),
        )
        per_partition = decoded.groupBy("partition").agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("status") == "malformed").alias("malformed"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
            F.count_if(F.col("status") == "valid").alias("_valid"),
        )
        # Both sides have one row per partition.
        out = per_partition.join(first_counts, "partition", "left").select(
            "partition",
            F.col("received").cast("long"), F.col("malformed").cast("long"), F.col("rejected").cast("long"),
            (F.col("_valid") - F.coalesce(F.col("already_stored"), F.lit(0))
             - F.coalesce(F.col("inserted"), F.lit(0))).cast("long").alias("repeated"),
            F.coalesce(F.col("already_stored"), F.lit(0)).cast("long").alias("already_stored"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
        ).checkpoint(eager=True)
        firsts.unpersist()
        return out
    finally:
        decoded.unpersist()


def message_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ingest does with each partition's records, against the stored event table."""
    records = _records(spark, tables_dir)
    return ingest_audit_of(records, EventStore(spark, table_path(tables_dir, QUAKE_EVENTS)))


def ingest_messages(records: DataFrame, store: EventStore, quarantine_path: str | None = None,
                    ingested_at: datetime | None = None) -> DataFrame:
    """Batch ingest of topic records: drop records without id or magnitude,
    quarantine those without time or position, keep the first valid record of
    each id and insert it when the id is absent on every date. Returns the
    inserted rows."""
    if quarantine_path:
        write_quarantine(quarantine_of(records), quarantine_path)
    winners = first_valid(decoded_records(records)).select(*EVENT_FIELDS).persist()
    try:
        return store.insert_if_absent(winners, ingested_at)
    finally:
        winners.unpersist()
