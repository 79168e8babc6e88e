"""The swarm alarm: alerts as the topic's messages arrive, not when somebody next looks at the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.config import INGEST_TRIGGER, SWARM_MIN_EVENTS, SWARM_RADIUS_KM, SWARM_WINDOW_HOURS
from tremor.operators.alerts import ARRIVAL, first_arrivals, is_late, swarm_alerts
from tremor.operators.messages import decode_messages
from tremor.sources.files import ReplacedFolders, make_folder, newest_before, recorded
from tremor.sources.ids import IdTable
from tremor.sources.messages import read_messages
from tremor.streaming.jobs import with_trigger, write_batch_once

ALERT_SCHEMA = ("event_id string, raised_at timestamp, lat_index bigint, lon_index bigint, started_at timestamp, "
                "max_magnitude double")
LATE_SCHEMA = "event_id string, arrived_at timestamp, event_time timestamp, magnitude double"


def run_swarm_alerts(spark: SparkSession, source: dict, out: str, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                     window_hours: float = SWARM_WINDOW_HOURS, min_events: int = SWARM_MIN_EVENTS,
                     radius_km: float = SWARM_RADIUS_KM) -> StreamingQuery:
    """Watch a topic for cells that become dense: ``out``/alerts gets a row in the micro-batch in which one does,
    ``out``/late one for each event that arrived too late to count.

    Only an event id's first valid record counts. The events that still count are handed from one micro-batch to the
    next, and none longer than its window, so neither batch boundaries nor a restart change the
    alerts. Records must come in order of their timestamps. One that comes behind those of an earlier micro-batch is
    judged among the events that still count."""
    counting, seen = ReplacedFolders(spark, f"{checkpoint}/counting"), IdTable(spark, f"{checkpoint}/seen-ids")
    seen.create(spark.createDataFrame([], "event_id string"))
    for table in ("alerts", "late"):
        make_folder(spark, f"{out}/{table}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_arrivals(decode_messages(batch, keep=ARRIVAL), window_hours, radius_km).persist()
        new, _ = recorded(spark, f"{checkpoint}/arrivals/{batch_id}", lambda: seen.absent(first))
        first.unpersist()
        clock = new.agg(F.max("timestamp")).first()[0]
        if clock is None:
            return
        counting.drop_older()  # the one before the last is needed no more: its successor's micro-batch is complete
        before = newest_before(spark, counting.path, batch_id)
        present = new if before is None else new.unionByName(before)
        # Earlier arrivals can't raise their alerts again.
        alerts = swarm_alerts(present, min_events).join(new.select("event_id"), "event_id", "left_semi")
        write_batch_once(alerts, f"{out}/alerts", batch_id)
        write_batch_once(new.where(is_late()).select("event_id", F.col("timestamp").alias("arrived_at"), "event_time", "magnitude"),
                         f"{out}/late", batch_id)
        present.where(F.col("until") >= F.lit(clock)).write.parquet(counting.new(batch_id))
        seen.add(new)

    stream = read_messages(spark, source, streaming=True)
    return with_trigger(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")


def late_events(spark: SparkSession, out: str) -> DataFrame:
    """The events that arrived too late to count."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/late")
