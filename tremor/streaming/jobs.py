"""Streaming jobs over landed feed snapshots and topic records.

Each job is a ``writeStream.foreachBatch`` query with a checkpoint. The sinks
are idempotent per micro-batch and never delete: event inserts skip stored
ids, and a per-batch output is written once into its own ``batch_id``
partition, which a replayed batch (same rows) finds present and skips.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.config import INGEST_TRIGGER, REFRESH_TRIGGER, TIME_WINDOW_HOURS
from tremor.functions.codec import encode_message_bytes
from tremor.operators import analytics, replay, swarms
from tremor.operators.feed import (
    ARRIVAL_ORDER, explode_features, flatten_features, is_complete, reject_reason,
)
from tremor.operators.messages import (
    RECORD_KEY, decode_messages, first_valid, is_malformed, is_valid, rejection,
)
from tremor.operators.window import events_in_window
from tremor.schemas import EVENT_FIELDS, SNAPSHOT_SCHEMA, VIEW_SCHEMA
from tremor.sources.files import ReplacedFolders, newest_before, path_exists
from tremor.sources.jdbc import JdbcEventStore
from tremor.sources.messages import read_messages
from tremor.sources.store import EventStore
from tremor.streaming.state import shown_again


MAX_FILE_AGE = "36500d"  # files count however late they land
SNAPSHOT_BYTES = 64 * 1024 * 1024  # what a micro-batch takes at most, compressed


def read_snapshot_stream(spark: SparkSession, landing: str, max_bytes: int = SNAPSHOT_BYTES) -> DataFrame:
    """Landed snapshot files (parquet with the snapshot columns), taken in
    arrival order, files of up to ``max_bytes`` per micro-batch."""
    return (spark.readStream.schema(SNAPSHOT_SCHEMA)
            .option("maxBytesPerTrigger", str(max_bytes))
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(landing))


def with_trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _start(spark: SparkSession, writer, trigger: str | None, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets how many partitions its state
    gets on first start (fixed in the checkpoint afterwards), independently of
    the session's batch setting, which is restored once the query has taken
    its own copy of the session conf."""
    if state_partitions is None:
        return with_trigger(writer, trigger).start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return with_trigger(writer, trigger).start()
    finally:
        spark.conf.set(key, previous)


def first_seen_features(snapshots: DataFrame) -> DataFrame:
    """Stream of the first occurrence of each feature id, in the micro-batch that brings it, plus every feature
    without an id (keyed by its own snapshot and position). Write it in update mode.

    The state holds each key's first occurrence and the time of its micro-batch, which a repeated
    micro-batch keeps. So a micro-batch may take any number of snapshots. ``feature_json`` is null for features that
    have all they need: only rejects are shown as they came."""
    flat = flatten_features(explode_features(snapshots.select("snapshot_id", "fetched_at", "body")),
                            keep=ARRIVAL_ORDER + ["feature_json"])
    key = F.coalesce(F.col("event_id"), F.concat(F.lit("\u0000"), F.col("snapshot_id").cast("string"), F.lit(":"),
                                                 F.col("position").cast("string")))
    first = F.struct(*ARRIVAL_ORDER, *EVENT_FIELDS, F.when(reject_reason().isNotNull(), F.col("feature_json")).alias("feature_json"))
    timed = flat.select(key.alias("_key"), first.alias("_seen"), F.current_timestamp().alias("_batch"))
    seen = timed.groupBy("_key").agg(F.min("_seen").alias("_first"), F.min("_batch").alias("_since"))
    return seen.where(F.col("_since") == F.current_timestamp()).select("_first.*")


def store_batch(store, rows: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """Insert-if-absent into a parquet store or a JDBC table; returns the added rows, the same ones
    when the batch is repeated into a parquet store."""
    if isinstance(store, JdbcEventStore):
        return store.insert_if_absent(rows, batch_id)
    return store.insert_batch(rows, f"{checkpoint}/inserts/{batch_id}")


def write_batch_once(df: DataFrame, path: str, batch_id: int, order: list[str] | None = None) -> None:
    """Write one micro-batch's rows (bounded by the trigger size) as a single
    file under its own ``batch_id`` partition, sorted by ``order``, whose columns are left out. A replay of the batch computes
    the same rows, so a partition that is already there is left as it is.

    Only the rows to write go to one task: what they come from stays where it is."""
    if path_exists(df.sparkSession, f"{path}/batch_id={batch_id}"):
        return
    rows = df.repartition(1)
    if order:
        rows = rows.sortWithinPartitions(*order).drop(*order)
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("append").partitionBy("batch_id").parquet(path))


def run_feed_ingest(spark: SparkSession, landing: str, store: EventStore, checkpoint: str,
                    quarantine_path: str, trigger: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Feed snapshots to the event table. First-seen
    dedup runs before the null check (an id first seen without a magnitude is
    never stored); incomplete first occurrences go to quarantine."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # One pass for both counts; an empty side writes nothing.
            n_rejected, n_valid = batch.agg(F.count_if(reject_reason().isNotNull()), F.count_if(is_complete())).first()
            if n_rejected:
                rejected = batch.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()).select(
                    "snapshot_id", "position", "event_id", "reason", "feature_json")
                write_batch_once(rejected, quarantine_path, batch_id)
            if n_valid:
                valid = batch.where(F.col("event_id").isNotNull() & is_complete()).select(*EVENT_FIELDS)
                store_batch(store, valid, batch_id, checkpoint)
        finally:
            batch.unpersist()

    # First-seen rows per micro-batch, in each progress update
    # (``query.lastProgress["observedMetrics"]["first_seen_features"]``).
    stream = first_seen_features(read_snapshot_stream(spark, landing)).observe(
        "first_seen_features",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNull()).alias("without_id"),
    )
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(spark, writer, trigger, state_partitions)


def run_feed_publish(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Streaming producer: one keyless JSON message per new feed id, written
    per micro-batch to ``target`` (a folder, partitioned by batch_id)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Persisted: the stateful step runs once although the batch is read twice.
        batch = batch.persist()
        try:
            named = batch.where(F.col("event_id").isNotNull())
            messages = named.select(
                *ARRIVAL_ORDER, F.lit(None).cast("binary").alias("key"), encode_message_bytes().alias("value"))
            if named.count():  # reads all partitions at once, where isEmpty() would begin with one
                write_batch_once(messages, target, batch_id, ARRIVAL_ORDER)
        finally:
            batch.unpersist()

    stream = first_seen_features(read_snapshot_stream(spark, landing))
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(spark, writer, trigger, state_partitions)


def run_feed_dedup_horizon(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           horizon: str = "2 days", trigger: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Feed events deduplicated on id with bounded state: an id is forgotten two horizons after the fetch of the
    snapshot that showed it (see :func:`tremor.streaming.state.shown_again`), so state no longer grows without
    end. Event times play no part: one dated far ahead expires nothing. Snapshots fetched more than a horizon before
    the last one of an earlier micro-batch are too late.

    The result doesn't depend on how many snapshots a micro-batch takes. The ids still remembered are handed from
    one to the next in a folder below the checkpoint."""
    remembered = ReplacedFolders(spark, f"{checkpoint}/remembered")
    keep = F.expr(f"INTERVAL {horizon}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_features(explode_features(batch), keep=ARRIVAL_ORDER)
        remembered.drop_older()
        before = newest_before(spark, remembered.path, batch_id)
        if before is None:
            before = spark.createDataFrame([], "event_id string, shown_at timestamp, clock timestamp")
        clock = before.agg(F.max("clock")).first()[0]
        named = flat.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
        if clock is not None:
            named = named.where(F.col("fetched_at") >= F.lit(clock) - keep)
        order = ["snapshot_id", "position"]
        # An id's first version in each snapshot time.
        first = named.groupBy("event_id", "fetched_at").agg(
            F.min(F.struct(*order, *[c for c in EVENT_FIELDS if c != "event_id"])).alias("v")).persist()
        try:
            now = first.agg(F.max("fetched_at")).first()[0]
            if now is None:
                return
            now = max(now, clock or now)
            shown = shown_again(first, before, keep).persist()
            rows = first.join(shown, ["event_id", "fetched_at"]).select("event_id", "fetched_at", "v.*")
            write_batch_once(rows.select("snapshot_id", "fetched_at", "position", *EVENT_FIELDS), target, batch_id)
            last = before.select("event_id", "shown_at").union(shown).groupBy("event_id").agg(F.max("shown_at").alias("shown_at"))
            last.where(F.col("shown_at") + keep + keep >= F.lit(now)).withColumn("clock", F.lit(now)).write.parquet(
                remembered.new(batch_id))
            shown.unpersist()
        finally:
            first.unpersist()

    snapshots = read_snapshot_stream(spark, landing).select("snapshot_id", "fetched_at", "body")
    writer = snapshots.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(spark, writer, trigger, state_partitions)


def batch_audit(decoded: DataFrame, inserted: DataFrame, batch_id: int) -> DataFrame:
    """One run-log row for a micro-batch of topic records."""
    counts = decoded.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(is_malformed()).alias("malformed"),
        F.count_if(~is_malformed() & ~is_valid()).alias("rejected"),
        F.count_if(is_valid()).alias("_valid"),
    )
    n_inserted = inserted.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(batch_id).cast("long").alias("micro_batch"),
        F.col("received").cast("long"), F.col("malformed").cast("long"), F.col("rejected").cast("long"),
        (F.col("_valid") - n_inserted).cast("long").alias("repeated"),
        n_inserted.cast("long").alias("inserted"),
    )


def run_message_ingest(spark: SparkSession, source: dict, store: EventStore | JdbcEventStore, checkpoint: str,
                       quarantine_path: str, audit_path: str | None = None,
                       trigger: str | None = INGEST_TRIGGER,
                       after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """The topic-to-table job: checkpointed micro-batches from the earliest
    offset; records without id or magnitude are dropped, those without time or
    position quarantined, the first valid record of each id inserted when the
    id is not stored yet. Empty micro-batches write nothing. ``audit_path``
    receives one run-log row per micro-batch; ``after_batch`` is then called with its number."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch.select(*RECORD_KEY, "value").distinct(),
                                  keep=RECORD_KEY + ["value"]).persist()
        try:
            if decoded.isEmpty():
                return
            rejected = decoded.where(~is_malformed()).withColumn("reason", rejection()).where(
                F.col("reason").isNotNull()).select(
                *RECORD_KEY, "event_id", "reason", F.col("value").cast("string").alias("value_text"))
            write_batch_once(rejected, quarantine_path, batch_id)
            winners = first_valid(decoded).select(*EVENT_FIELDS).persist()
            inserted = store_batch(store, winners, batch_id, checkpoint)
            winners.unpersist()
            if audit_path:
                write_batch_once(batch_audit(decoded, inserted, batch_id), audit_path, batch_id)
            if after_batch:
                after_batch(batch_id)
        finally:
            decoded.unpersist()

    # Record counts per micro-batch, reported in each progress update
    # (``query.lastProgress["observedMetrics"]["topic_records"]``).
    stream = read_messages(spark, source, streaming=True).observe(
        "topic_records",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


RESULT_TABLES = ["swarms", "kpis", "histogram", "recent", "map"]


def _write_table_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder; a folder completed earlier (Spark's
    ``_SUCCESS`` marker) is kept as it is. An incomplete one is reported,
    not removed."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    if path_exists(spark, path):
        raise RuntimeError(f"incomplete refresh output at {path}; inspect it before the tick is replayed")
    df.write.mode("errorifexists").parquet(path)


def refresh_dashboard(events: DataFrame, view: dict, out: str, tick: int | None = None) -> DataFrame:
    """Recompute the panels for one render's settings and clock into a new
    ``tick=<n>`` folder of each result table below ``out`` (nothing is
    deleted; :func:`latest_results` reads the newest complete tick). Returns
    the refresh log row."""
    spark = events.sparkSession
    tick = int(view["view_id"] if tick is None else tick)
    target = {name: f"{out}/{name}/tick={tick}" for name in RESULT_TABLES}
    if path_exists(spark, f"{out}/map/tick={tick}/_SUCCESS"):
        # A replayed tick: its tables are complete (map is written last).
        return _refresh_log(spark, view, target)
    as_of = view["viewed_at"]
    hours = TIME_WINDOW_HOURS[view["time_window"]]
    window = events_in_window(events, hours, as_of).persist()
    try:
        found = swarms.detect_swarms(events, view["swarm_window_h"], view["swarm_min_events"],
                                     view["swarm_radius_km"], as_of)
        _write_table_once(swarms.swarm_zones(swarms.rank_swarms(found), view["swarm_radius_km"]),
                          target["swarms"])
        n_swarms = spark.read.parquet(target["swarms"]).select(F.count(F.lit(1))).scalar()
        _write_table_once(analytics.kpi_summary(window, n_swarms), target["kpis"])
        _write_table_once(analytics.magnitude_histogram(window), target["histogram"])
        _write_table_once(analytics.recent_events(window), target["recent"])
        _write_table_once(analytics.map_layer(window), target["map"])
    finally:
        window.unpersist()
    return _refresh_log(spark, view, target)


def _refresh_log(spark: SparkSession, view: dict, target: dict) -> DataFrame:
    return spark.read.parquet(target["kpis"]).select(
        F.lit(view["view_id"]).cast("long").alias("view_id"),
        F.lit(view["viewed_at"]).cast("timestamp").alias("as_of"),
        "event_count", "active_swarms",
        spark.read.parquet(target["histogram"]).select(F.count(F.lit(1))).scalar().alias("histogram_bins"),
        spark.read.parquet(target["recent"]).select(F.count(F.lit(1))).scalar().alias("recent_rows"),
    )


def refresh_renders(events: DataFrame, views: DataFrame, out: str, tick: int) -> DataFrame:
    """Recompute the panels of all renders in ``views``, each with its own clock and settings, into a new
    ``tick=<n>`` folder of each result table; rows carry their ``view_id``. The map table holds each event that
    any render shows once, with its time, since its attributes don't depend on the render. Returns a log row for each render."""
    spark = events.sparkSession
    target = {name: f"{out}/{name}/tick={tick}" for name in RESULT_TABLES}

    def kpis() -> DataFrame:
        counts = spark.read.parquet(target["swarms"]).groupBy("view_id").agg(F.count(F.lit(1)).alias("active_swarms"))
        return replay.window_kpis(events, views).join(counts, "view_id", "left").fillna(0, ["active_swarms"])

    panels = {
        "swarms": lambda: replay.window_swarms(events, views),
        "kpis": kpis,
        "histogram": lambda: replay.window_histograms(events, views),
        "recent": lambda: replay.window_recent(events, views),
        "map": lambda: analytics.map_layer(replay.shown_events(events, views), keep=("event_time",)),
    }
    for name, panel in panels.items():
        if not path_exists(spark, f"{target[name]}/_SUCCESS"):  # a replayed tick keeps what it has
            _write_table_once(panel(), target[name])

    def rows(name: str, count: str) -> DataFrame:
        return spark.read.parquet(target[name]).groupBy("view_id").agg(F.count(F.lit(1)).alias(count))

    return (views.select("view_id", F.col("viewed_at").alias("as_of"))
            .join(spark.read.parquet(target["kpis"]).select("view_id", "event_count", "active_swarms"), "view_id")
            .join(rows("histogram", "histogram_bins"), "view_id", "left").join(rows("recent", "recent_rows"), "view_id", "left")
            .fillna(0, ["histogram_bins", "recent_rows"]))


def latest_results(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The newest tick of one result table (swarms, kpis, histogram, recent or
    map) written by the refresh jobs. Ticks are found from the KPI table,
    which holds exactly one row per tick (the others may be empty)."""
    newest = spark.read.parquet(f"{out}/kpis").agg(F.max("tick")).first()[0]
    return spark.read.parquet(f"{out}/{table}").where(F.col("tick") == F.lit(newest)).drop("tick")


def run_dashboard_refresh(spark: SparkSession, events_path: str, views_landing: str, out: str,
                          log_path: str, checkpoint: str, trigger: str | None = REFRESH_TRIGGER) -> StreamingQuery:
    """Refresh the dashboard's result tables on every tick of a stream of renders: each
    micro-batch takes the renders that landed and recomputes the panels of all of them together,
    with their own clocks and settings, into a new folder for each tick."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                log = refresh_renders(EventStore(spark, events_path).scan(), batch, out, tick=batch_id)
                write_batch_once(log, log_path, batch_id)
        finally:
            batch.unpersist()

    views = spark.readStream.schema(VIEW_SCHEMA).option("maxFilesPerTrigger", "1").option("maxFileAge", MAX_FILE_AGE).parquet(
        views_landing)
    writer = views.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def run_clock_refresh(spark: SparkSession, events_path: str, out: str, log_path: str, checkpoint: str,
                      settings: dict | None = None, every: str = REFRESH_TRIGGER) -> StreamingQuery:
    """Refresh the dashboard's result tables on a clock, as of the time of each
    tick, so results age even when no new event arrives. Ticks come from a
    ``rate`` source (one row per second, so every trigger has a batch);
    ``settings`` overrides the widget defaults."""
    chosen = {"time_window": "Last 24 hours", "swarm_window_h": 1, "swarm_min_events": 10,
              "swarm_radius_km": 50, **(settings or {})}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        view = {**chosen, "view_id": batch_id, "viewed_at": datetime.now(timezone.utc)}
        log = refresh_dashboard(EventStore(spark, events_path).scan(), view, out, tick=batch_id)
        write_batch_once(log, log_path, batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    writer = ticks.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=every).start()
