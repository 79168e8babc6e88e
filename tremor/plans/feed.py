"""Feed jobs: landed snapshots to features, flat events, messages and stored events.

All jobs take the snapshot table (snapshot_id, fetched_at, body): rows landed
twice are identical copies and count once; a body that is not valid JSON
yields no features. Arrival order is (fetched_at, snapshot_id, position).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.codec import encode_message_bytes
from tremor.operators.feed import (
    ARRIVAL_ORDER, distinct_snapshots, explode_features, flatten_features, is_complete,
    parse_documents, reject_reason,
)
from tremor.operators.joins import join_checked
from tremor.operators.sequence import with_sequence
from tremor.schemas import EVENT_FIELDS
from tremor.session import configure, new_work_dir
from tremor.sources.messages import read_messages, write_messages
from tremor.operators.messages import decode_messages
from tremor.sources.files import path_exists
from tremor.sources.store import EventStore, write_quarantine
from tremor.sources.tables import read_events, read_snapshots

QUARANTINE_COLUMNS = ["snapshot_id", "position", "event_id", "reason", "feature_json"]


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_snapshots(spark, tables_dir).select("snapshot_id", "fetched_at", "body")


def _flat(snapshots: DataFrame) -> DataFrame:
    """Every feature (copies of a snapshot included), flattened, with its order and raw text."""
    return flatten_features(explode_features(snapshots), keep=ARRIVAL_ORDER + ["feature_json"])


def considered_features(snapshots: DataFrame) -> DataFrame:
    """The first occurrence of each feature id, plus every feature without an id.

    One aggregation serves both: a feature without an id is keyed by its own
    (snapshot_id, position), which also folds the copies of a landed-twice
    snapshot together. The minimum is taken map-side before the shuffle.
    """
    flat = _flat(snapshots)
    key = F.coalesce(
        F.col("event_id"),
        F.concat(F.lit("\u0000"), F.col("snapshot_id").cast("string"), F.lit(":"), F.col("position").cast("string")),
    )
    payload = [c for c in EVENT_FIELDS] + ["feature_json"]
    packed = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in payload])
    first = flat.groupBy(key.alias("_key")).agg(F.min(packed).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in ARRIVAL_ORDER + payload])


def feed_features_of(snapshots: DataFrame) -> DataFrame:
    feats = explode_features(distinct_snapshots(snapshots))
    ident = F.from_json(F.col("feature_json"), "id variant")["id"]
    text_id = F.when(F.schema_of_variant(ident) == "STRING", F.try_variant_get(ident, "$", "string"))
    return feats.select("snapshot_id", "fetched_at", "position", text_id.alias("event_id"), "feature_json")


def feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of each distinct snapshot, in document order, with its raw JSON."""
    return feed_features_of(_snapshots(spark, tables_dir))


def feed_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature flattened to the twelve event fields; no dedup, no filtering."""
    feats = explode_features(distinct_snapshots(_snapshots(spark, tables_dir)))
    return flatten_features(feats, keep=["snapshot_id", "position"])


def quarantine_of(considered: DataFrame) -> DataFrame:
    return considered.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()).select(
        *QUARANTINE_COLUMNS)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ingest cannot store, with the first missing required field and raw JSON."""
    return quarantine_of(considered_features(_snapshots(spark, tables_dir)))


def poll_audit_of(snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot: features, ids seen for the first time, running total.

    Documents are parsed once into a narrow (snapshot, id) frame; the first
    snapshot of each id comes from a map-side-combined minimum; one ordered
    numbering pass gives poll_seq and the running total together.
    """
    docs = parse_documents(snapshots)
    narrow = docs.select(
        "snapshot_id", "fetched_at", "parsed",
        F.coalesce(F.size("features"), F.lit(0)).cast("int").alias("features"),
        F.posexplode_outer("features").alias("_pos", "_feature"),
    ).select(
        "snapshot_id", "fetched_at", "parsed", "features",
        F.from_json("_feature", "id string")["id"].alias("event_id"),
    ).persist()
    try:
        per_snapshot = narrow.select("snapshot_id", "fetched_at", "parsed", "features").distinct()
        firsts = narrow.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
            F.min(F.struct("fetched_at", "snapshot_id")).alias("_first"))
        new_ids = firsts.groupBy(F.col("_first.snapshot_id").alias("snapshot_id")).agg(
            F.count(F.lit(1)).alias("new_ids"))
        audit = per_snapshot.join(new_ids, "snapshot_id", "left").withColumn(
            "new_ids", F.coalesce(F.col("new_ids"), F.lit(0)).cast("long"))
        audited = with_sequence(audit, [F.col("fetched_at"), F.col("snapshot_id")], "poll_seq",
                                running_sums={"seen_total": "new_ids"})
        return audited.select("snapshot_id", "poll_seq", "fetched_at", "parsed", "features", "new_ids",
                              F.col("seen_total").cast("long").alias("seen_total"))
    finally:
        narrow.unpersist()


def feed_poll_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: feature count, ids shown for the first time, running total of ids."""
    return poll_audit_of(_snapshots(spark, tables_dir))


def lost_events_of(snapshots: DataFrame) -> DataFrame:
    flat = _flat(snapshots).where(F.col("event_id").isNotNull())
    order = [F.col(c) for c in ARRIVAL_ORDER]
    complete = is_complete()
    reason = reject_reason(["magnitude", "event_time", "latitude", "longitude"])
    agg = flat.groupBy("event_id").agg(
        F.min(F.struct(*order, complete.alias("complete"), reason.alias("reason"))).alias("first"),
        F.min(F.when(complete, F.struct(*order, F.col("magnitude").alias("magnitude")))).alias("next"),
    )
    return agg.where(~F.col("first.complete") & F.col("next").isNotNull()).select(
        "event_id",
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        F.col("first.position").alias("first_position"),
        F.col("first.reason").alias("reason"),
        F.col("next.snapshot_id").alias("next_snapshot_id"),
        F.col("next.position").alias("next_position"),
        F.col("next.magnitude").alias("next_magnitude"),
    )


def feed_lost_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose first occurrence lacks a required field though a later one is complete."""
    return lost_events_of(_snapshots(spark, tables_dir))


def revisions_of(snapshots: DataFrame) -> DataFrame:
    """Per feed id seen in more than one snapshot: how its version changed.

    Aggregations only (a first pass per (id, magnitude) for the distinct
    count), so an id carried by every snapshot is combined map-side.
    """
    flat = _flat(distinct_snapshots(snapshots)).where(F.col("event_id").isNotNull())
    order = [F.col(c) for c in ARRIVAL_ORDER]
    per_mag = flat.groupBy("event_id", "magnitude").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("snapshot_id").alias("snaps"),
        F.min(F.struct(*order, F.col("magnitude").alias("m"), F.col("event_time").alias("t"))).alias("first"),
        F.max(F.struct(*order, F.col("magnitude").alias("m"), F.col("event_time").alias("t"))).alias("last"),
        F.min("event_time").alias("t_min"), F.max("event_time").alias("t_max"),
    )
    snaps = flat.select("event_id", "snapshot_id").distinct().groupBy("event_id").agg(
        F.count(F.lit(1)).alias("snapshots"))
    per_id = per_mag.groupBy("event_id").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("magnitudes"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"),
    ).join(snaps, "event_id")
    return per_id.where(F.col("snapshots") >= 2).select(
        "event_id", F.col("occurrences").cast("long"), F.col("snapshots").cast("long"),
        F.col("magnitudes").cast("long").alias("distinct_magnitudes"),
        F.col("first.m").alias("first_magnitude"), F.col("last.m").alias("last_magnitude"),
        ((F.unix_micros("t_max") - F.unix_micros("t_min")) / F.lit(1_000_000.0)).alias("time_shift_s"),
    )


def feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed id carried by several snapshots: occurrences, distinct magnitudes,
    first and last magnitude, and how far its origin time moved."""
    return revisions_of(_snapshots(spark, tables_dir))


LISTED_HOURS = 24  # how long the past-day feed lists an event


def retractions_of(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Events that a feed stopped listing while they were recent enough to be listed, and whether
    ``stored`` holds them. Snapshots of one feed follow each other; features are reduced to the last of
    each id before anything else, and only the narrow snapshot list is put in order."""
    path = F.split("source_file", "/")
    feed = F.array_join(F.slice(path, F.lit(1), F.greatest(F.size(path) - 4, F.lit(0))), "/")
    # The feed's name travels with the snapshot's id.
    named = snapshots.groupBy("snapshot_id").agg(F.min(feed).alias("feed"), F.min("fetched_at").alias("fetched_at"))
    docs = parse_documents(distinct_snapshots(snapshots)).where("features is not null").select("snapshot_id")
    order = Window.partitionBy("feed").orderBy("fetched_at", "snapshot_id")
    polls = named.join(docs, "snapshot_id", "left_semi").withColumn("missing_since", F.lead("fetched_at").over(order))
    flat = _flat(distinct_snapshots(snapshots)).where("event_id is not null")
    last = F.struct(*ARRIVAL_ORDER, "event_time", "magnitude")
    seen = join_checked(flat, polls.select("snapshot_id", "feed", "missing_since"), "snapshot_id").groupBy(
        "feed", "event_id").agg(F.max(F.struct(last.alias("last"), "missing_since")).alias("_l"))
    gone = seen.select("feed", "event_id", "_l.last.event_time", "_l.last.magnitude",
                       F.col("_l.last.fetched_at").alias("last_seen_at"), "_l.missing_since").where(
        F.col("event_time") >= F.col("missing_since") - F.expr(f"interval {LISTED_HOURS} hours"))
    held = stored.select("event_id", F.lit(True).alias("stored")).distinct()
    return gone.join(held, "event_id", "left").select(
        "feed", "event_id", "event_time", "magnitude", "last_seen_at", "missing_since",
        F.coalesce("stored", F.lit(False)).alias("stored"))


def feed_retractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the feed withdrew, and whether the insert-only event table still holds them."""
    configure(spark)
    return retractions_of(read_snapshots(spark, tables_dir), read_events(spark, tables_dir))


def publish_of(snapshots: DataFrame, already_published: DataFrame | None = None) -> DataFrame:
    """First-seen version of each feature id not yet published, numbered from
    1 in arrival order."""
    first = considered_features(snapshots).where(F.col("event_id").isNotNull())
    if already_published is not None:
        first = first.join(already_published, "event_id", "left_anti")
    numbered = with_sequence(first, [F.col(c) for c in ARRIVAL_ORDER], "seq")
    return numbered.select("seq", *EVENT_FIELDS)


def published_ids(spark: SparkSession, target: dict) -> DataFrame | None:
    """Event ids that the target topic already carries, whatever else its messages hold (None for a new folder)."""
    if target.get("format", "parquet") != "kafka" and not path_exists(spark, target["path"]):
        return None
    existing = read_messages(spark, target).select("value")
    return decode_messages(existing, keep=[]).select("event_id").where(F.col("event_id").isNotNull()).distinct()


def publish_feed(snapshots: DataFrame, target: dict) -> DataFrame:
    """Producer job: one keyless JSON message per new id, written to ``target``
    (see :func:`tremor.sources.messages.write_messages`); ids that the target
    already carries are skipped, so a re-run publishes nothing twice. Returns
    the published rows with their sequence number."""
    published = publish_of(snapshots, published_ids(snapshots.sparkSession, target))
    messages = published.select(
        F.lit(None).cast("binary").alias("key"), encode_message_bytes().alias("value"), "seq")
    write_messages(messages, target)
    return published


def feed_publish(spark: SparkSession, tables_dir: str, *, target: dict | None = None) -> DataFrame:
    """Publish the feed as messages; by default to a new folder under the shared checkpoint folder."""
    snapshots = _snapshots(spark, tables_dir)
    target = target or {"format": "parquet", "path": new_work_dir(spark, "published")}
    return publish_feed(snapshots, target)


def ingest_feed(snapshots: DataFrame, store: EventStore, quarantine_path: str | None = None,
                ingested_at: datetime | None = None) -> DataFrame:
    """Batch ingest: first-seen version of each id (before any null check),
    incomplete ones quarantined, the rest inserted when absent on every date.
    Returns the inserted rows."""
    considered = considered_features(snapshots).persist()
    try:
        if quarantine_path:
            write_quarantine(quarantine_of(considered), quarantine_path)
        valid = considered.where(F.col("event_id").isNotNull() & is_complete()).select(*EVENT_FIELDS)
        return store.insert_if_absent(valid, ingested_at)
    finally:
        considered.unpersist()
