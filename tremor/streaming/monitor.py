"""The whole monitor: landed feed files to topic messages, stored events and current results.

Two streams are chained by the topic. The publisher takes the feed's files as they
land and adds one message for each event id that the topic lacks. The ingest job
stores the messages' events and replaces the dashboard's results after each
micro-batch. Either can be stopped and started again by itself: both go on from their
checkpoints, and what a micro-batch is about to do is written there before it does it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.config import INGEST_TRIGGER, TIME_WINDOW_HOURS
from tremor.functions.codec import encode_message_bytes
from tremor.functions.time import resolve_as_of
from tremor.operators import analytics, swarms
from tremor.operators.feed import ARRIVAL_ORDER, explode_features, first_occurrence, flatten_features
from tremor.operators.window import events_in_window
from tremor.plans.feed import published_ids
from tremor.schemas import EVENT_FIELDS
from tremor.sources.feed import MAX_BYTES, read_feed
from tremor.sources.files import ReplacedFolders, make_folder, names_in, path_exists, recorded
from tremor.sources.ids import IdTable
from tremor.sources.store import EventStore
from tremor.streaming.jobs import run_message_ingest, with_trigger


def run_publisher(spark: SparkSession, landing: str, topic: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                  max_bytes: int = MAX_BYTES) -> StreamingQuery:
    """Publish the first version of each event id in the GeoJSON files that land in ``landing``, as one keyless
    JSON message, unless the folder ``topic`` carries the id already.

    Published ids are looked up by their hash, so no state grows with the topic. They are read from the topic
    itself when the job starts for the first time."""
    published = IdTable(spark, f"{checkpoint}/published-ids")
    earlier = published_ids(spark, {"path": topic})
    published.create(spark.createDataFrame([], "event_id string") if earlier is None else earlier)

    def publish(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_features(explode_features(batch.select("snapshot_id", "fetched_at", "body")), keep=ARRIVAL_ORDER)
        first = first_occurrence(flat, ARRIVAL_ORDER, EVENT_FIELDS).persist()
        new, _ = recorded(spark, f"{checkpoint}/publishes/{batch_id}", lambda: published.absent(first))
        first.unpersist()
        files = new.inputFiles()
        if not files or new.isEmpty():
            return
        # The record's own name is that of the batch's folder in the topic. One task writes the
        # messages in order, to one file, which is there as a whole or not at all.
        folder = f"{topic.rstrip('/')}/{files[0].rsplit('/', 2)[1]}"
        if not any(name.startswith("part-") for name in names_in(spark, folder)):
            ordered = new.coalesce(1).sortWithinPartitions(*ARRIVAL_ORDER)
            ordered.select(
                F.lit(None).cast("binary").alias("key"), encode_message_bytes().alias("value"), F.lit(0).alias("partition"),
                (F.lit(batch_id * 2**32) + F.monotonically_increasing_id()).alias("offset"),
                F.current_timestamp().alias("timestamp")).write.mode("append").parquet(folder)
        published.add(new)

    files = read_feed(spark, landing, streaming=True, max_bytes=max_bytes)
    return with_trigger(files.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), trigger).start()


def refresh_current(events: DataFrame, results: ReplacedFolders, number: int, as_of: datetime | str | None = None) -> None:
    """Replace the dashboard's results as one unit: ``window``, ``swarms``, ``histogram``, ``recent`` and ``kpis``
    (a row for each display window offered), all of the same moment.

    They go to a new folder, which :func:`current_results` reads once its last table is complete; only then
    does the one before it go."""
    spark, folder, now = events.sparkSession, results.new(number), resolve_as_of(as_of)
    events_in_window(events, as_of=now).write.parquet(f"{folder}/window")
    window = spark.read.parquet(f"{folder}/window")
    swarms.rank_swarms(swarms.detect_swarms(events, as_of=now)).write.parquet(f"{folder}/swarms")
    analytics.magnitude_histogram(window).write.parquet(f"{folder}/histogram")
    analytics.recent_events(window).write.parquet(f"{folder}/recent")
    active = F.lit(spark.read.parquet(f"{folder}/swarms").count())
    analytics.kpis_by_window(events, sorted(TIME_WINDOW_HOURS.values()), now, active).write.parquet(f"{folder}/kpis")
    results.drop_older()


def current_results(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One of the tables of the newest complete refresh below ``path``."""
    complete = [name for name in names_in(spark, path) if path_exists(spark, f"{path}/{name}/kpis/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete refresh in {path}")
    return spark.read.parquet(f"{path}/{complete[-1]}/{table}")


def run_monitor(spark: SparkSession, landing: str, topic: str, store: EventStore, results: ReplacedFolders, checkpoint: str,
                quarantine: str, trigger: str | None = INGEST_TRIGGER,
                as_of: datetime | str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the publisher and the ingest job; return both queries.

    Results are as of each refresh, or always as of ``as_of``. With the trigger ``availableNow`` the publisher
    ends first, so the ingest job takes all that has landed. Results that an earlier process left stay in their
    folder, but nothing reads them once there are newer ones."""
    make_folder(spark, topic)
    publisher = run_publisher(spark, landing, topic, f"{checkpoint}/publisher", trigger)
    if trigger in (None, "availableNow"):
        publisher.awaitTermination()
    ingest = run_message_ingest(
        spark, {"format": "parquet", "path": topic}, store, f"{checkpoint}/ingest", quarantine, trigger=trigger,
        after_batch=lambda number: refresh_current(store.scan(), results, number, as_of))
    return publisher, ingest
