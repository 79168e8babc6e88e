"""Streaming jobs on small landed files: restarts, replays and state."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.events import WORKED, frame
from tests.test_feed import doc, feature
from tests.test_messages import msg
from tremor.plans.feed import ingest_feed
from tremor.plans.topic import ingest_messages
from tremor.schemas import EVENT_FIELDS, SNAPSHOT_SCHEMA, TOPIC_RECORD_SCHEMA
from tremor.sources.store import EventStore
from tremor.streaming import jobs


def land(folder, name, table, seq):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + seq
    os.utime(path, (stamp, stamp))


def land_snapshot(folder, seq, body):
    table = pa.table({"snapshot_id": [seq], "fetched_at": [datetime(2024, 1, 30, 0, seq)],
                      "source_file": [f"landing/{seq}.geojson"], "body": [body]},
                     schema=pa.schema([("snapshot_id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                                       ("source_file", pa.string()), ("body", pa.string())]))
    land(folder, f"{seq:05d}.parquet", table, seq)


def forget_last_commit(ckpt):
    """Drop the last commit marker (and its checksum) so the batch is replayed."""
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = f"{ckpt}/commits/{name}"
        if os.path.exists(path):
            os.remove(path)


def stored_rows(store):
    return sorted(tuple(r) for r in store.scan().select(*EVENT_FIELDS).collect())


# Made-up snapshots: revisions, an id first seen without magnitude, a repeat
# inside one document, a late event (days before the fetch).
SNAPS = [
    doc(feature("a", mag=None), feature("b"), feature("b", mag=8.0)),
    doc(feature("a", mag=5.0), feature("b", mag=9.9), feature("c", time=1_705_000_000_000)),
    doc(feature("d"), feature("c", mag=1.0), feature(None)),
]


def test_feed_stream_equals_batch_across_restart(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    stream_store = EventStore(spark, f"{scratch}/stream_store")
    for seq, body in enumerate(SNAPS[:2], start=1):
        land_snapshot(landing, seq, body)
    jobs.run_feed_ingest(spark, landing, stream_store, ckpt, f"{scratch}/q", trigger="availableNow").awaitTermination()
    land_snapshot(landing, 3, SNAPS[2])
    query = jobs.run_feed_ingest(spark, landing, stream_store, ckpt, f"{scratch}/q", trigger="availableNow")
    query.awaitTermination()
    observed = [p["observedMetrics"]["first_seen_features"] for p in query.recentProgress if p.get("observedMetrics")]
    assert observed and observed[-1]["rows"] == 2 and observed[-1]["without_id"] == 1     # "d" and the id-less one

    snaps = spark.createDataFrame(
        [(i, datetime(2024, 1, 30, 0, i), f"landing/{i}.geojson", b) for i, b in enumerate(SNAPS, start=1)],
        SNAPSHOT_SCHEMA)
    batch_store = EventStore(spark, f"{scratch}/batch_store")
    ingest_feed(snaps, batch_store)
    assert stored_rows(stream_store) == stored_rows(batch_store)
    ids = sorted(r[0] for r in stored_rows(stream_store))
    assert ids == ["b", "c", "d"]                                   # "a" was first seen without a magnitude
    assert dict((r[0], r[1]) for r in stored_rows(stream_store))["b"] == 3.0


def test_replayed_feed_batch_inserts_nothing(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = EventStore(spark, f"{scratch}/store")
    for seq, body in enumerate(SNAPS, start=1):
        land_snapshot(landing, seq, body)
    jobs.run_feed_ingest(spark, landing, store, ckpt, f"{scratch}/q", trigger="availableNow").awaitTermination()
    before = stored_rows(store)
    forget_last_commit(ckpt)
    jobs.run_feed_ingest(spark, landing, store, ckpt, f"{scratch}/q", trigger="availableNow").awaitTermination()
    assert stored_rows(store) == before


def land_records(folder, seq, values, first_offset):
    rows = {"key": [None] * len(values), "value": values, "topic": ["t"] * len(values),
            "partition": [0] * len(values), "offset": list(range(first_offset, first_offset + len(values))),
            "timestamp": [datetime(2024, 1, 30)] * len(values), "timestampType": [0] * len(values)}
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    land(folder, f"{seq:05d}.parquet", pa.table(rows, schema=schema), seq)


MESSAGES = [
    [msg(eid="m1", mag=None), msg(eid="m1", mag=2.0), msg(eid="m2", lat=None), msg(eid="m3")],
    [msg(eid="m1", mag=7.0), msg(eid="m2"), b"garbage", msg(eid="m4", time="2024-01-01T00:00:00Z")],
]


def test_landed_records_fill_a_micro_batch_by_size(spark, scratch):
    landing, audit = f"{scratch}/landing", f"{scratch}/audit"
    for seq in range(3):
        land_records(landing, seq, [msg(eid=f"m{seq}")], seq)
    two = sum(os.path.getsize(f"{landing}/{seq:05d}.parquet") for seq in range(2))
    jobs.run_message_ingest(spark, {"path": landing, "max_bytes_per_trigger": two}, EventStore(spark, f"{scratch}/store"),
                            f"{scratch}/ckpt", f"{scratch}/q", audit, trigger="availableNow").awaitTermination()
    assert sorted(r.received for r in spark.read.parquet(audit).collect()) == [1, 2]


def test_message_stream_equals_batch_and_survives_replay(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = EventStore(spark, f"{scratch}/store")
    audit = f"{scratch}/audit"
    land_records(landing, 1, MESSAGES[0], 0)
    jobs.run_message_ingest(spark, {"format": "parquet", "path": landing}, store, ckpt, f"{scratch}/q",
                            audit, trigger="availableNow").awaitTermination()
    land_records(landing, 2, MESSAGES[1], 4)
    query = jobs.run_message_ingest(spark, {"format": "parquet", "path": landing}, store, ckpt, f"{scratch}/q",
                                    audit, trigger="availableNow")
    query.awaitTermination()
    observed = [p["observedMetrics"]["topic_records"] for p in query.recentProgress if p.get("observedMetrics")]
    assert observed and observed[-1]["records"] == 4
    got = stored_rows(store)
    assert [(r[0], r[1]) for r in got] == [("m1", 2.0), ("m2", 4.2), ("m3", 4.2), ("m4", 4.2)]

    recs = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(landing)
    batch_store = EventStore(spark, f"{scratch}/batch_store")
    ingest_messages(recs, batch_store)
    assert stored_rows(batch_store) == got

    log = sorted(tuple(r) for r in spark.read.parquet(audit).select(
        "micro_batch", "received", "malformed", "rejected", "repeated", "inserted").collect())
    assert log == [(0, 4, 1, 1, 0, 2), (1, 4, 1, 0, 1, 2)]

    forget_last_commit(ckpt)
    jobs.run_message_ingest(spark, {"format": "parquet", "path": landing}, store, ckpt, f"{scratch}/q",
                            audit, trigger="availableNow").awaitTermination()
    assert stored_rows(store) == got


def test_dedup_horizon_expires_state(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out"
    t0 = 1_706_000_000_000
    # One snapshot a minute apart from the last at least; an event dated far ahead expires and loses nothing.
    for minute, ids in ((1, "hh"), (2, "n"), (3, "m"), (10, "h"), (11, "o"), (12, "h")):
        land_snapshot(landing, minute, doc(*[feature(i, time=4_000_000_000_000 if i == "n" else t0) for i in ids]))
    jobs.run_feed_dedup_horizon(spark, landing, out, ckpt, horizon="1 minute", trigger="availableNow").awaitTermination()
    ids = sorted(r.event_id for r in spark.read.parquet(out).collect())
    assert ids == ["h", "h", "m", "n", "o"]                         # "h" came back once its state expired


def test_clock_refresh_writes_results_as_of_now(spark, scratch):
    import glob
    import time

    store = EventStore(spark, f"{scratch}/store")
    now = datetime.utcnow().replace(microsecond=0)
    recent = [("n1", 3.0, "Site", now, 1.0, 2.0, 5.0, None, False, 1, "ml", "t", now, now.date())]
    store.append(spark.createDataFrame(recent, store.scan().schema))
    query = jobs.run_clock_refresh(spark, store.path, f"{scratch}/out", f"{scratch}/log", f"{scratch}/ckpt",
                                   every="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not glob.glob(f"{scratch}/log/batch_id=*/*.parquet"):
            time.sleep(0.5)
    finally:
        query.stop()
    log = spark.read.parquet(f"{scratch}/log").collect()
    assert log and all(r.event_count == 1 and r.recent_rows == 1 for r in log)


def test_state_partitions_are_set_per_query(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for seq, body in enumerate(SNAPS, start=1):
        land_snapshot(landing, seq, body)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run_feed_publish(spark, landing, f"{scratch}/out", ckpt, trigger="availableNow",
                          state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(n for n in os.listdir(f"{ckpt}/offsets") if n.isdigit())
    with open(f"{ckpt}/offsets/{offsets[0]}") as fh:
        assert '"spark.sql.shuffle.partitions":"3"' in fh.read()
    assert sorted(n for n in os.listdir(f"{ckpt}/state/0") if n.isdigit()) == ["0", "1", "2"]


def test_refresh_ticks_keep_earlier_results(spark, scratch):
    from tremor.streaming.jobs import latest_results, refresh_dashboard
    events = frame(spark, WORKED)
    view = {"view_id": 1, "viewed_at": datetime(2024, 1, 31), "time_window": "Last 24 hours",
            "swarm_window_h": 1, "swarm_min_events": 3, "swarm_radius_km": 50}
    first = refresh_dashboard(events, view, f"{scratch}/out", tick=1).first()
    again = refresh_dashboard(events, view, f"{scratch}/out", tick=1).first()      # replayed tick
    later = refresh_dashboard(events, {**view, "viewed_at": datetime(2030, 1, 1)}, f"{scratch}/out", tick=2).first()
    assert (first.event_count, first.active_swarms) == (9, 1) and tuple(again) == tuple(first)
    assert later.event_count == 0
    assert latest_results(spark, f"{scratch}/out", "kpis").first().event_count == 0
    assert spark.read.parquet(f"{scratch}/out/kpis").count() == 2


def test_refresh_covers_every_render(spark, scratch):
    from tests.test_replay_edges import EVENTS, HOURS, VIEWS, in_window
    from tremor.schemas import VIEW_SCHEMA
    events, store = frame(spark, EVENTS), EventStore(spark, f"{scratch}/store")
    store.append(events)
    spark.createDataFrame(VIEWS, VIEW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/views")
    jobs.run_dashboard_refresh(spark, store.path, f"{scratch}/views", f"{scratch}/out", f"{scratch}/log",
                               f"{scratch}/ckpt", trigger="availableNow").awaitTermination()
    log = {r.view_id: r for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert {v: r.event_count for v, r in log.items()} == {v[0]: len(in_window(v[1], HOURS[v[3]])) for v in VIEWS}
    assert all(r.recent_rows == r.event_count for r in log.values())


def test_feed_stream_has_no_python_step(spark, scratch):
    land_snapshot(f"{scratch}/landing", 1, SNAPS[0])
    plan = jobs.first_seen_features(jobs.read_snapshot_stream(spark, f"{scratch}/landing"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_first_versions_win_within_and_across_batches(spark, scratch):
    """Several documents in one micro-batch and in one file; one lands again later."""
    landing, store = f"{scratch}/landing", EventStore(spark, f"{scratch}/store")
    rows = [(i, datetime(2024, 1, 30, 0, i), f"landing/{i}.geojson", b) for i, b in enumerate(SNAPS, start=1)]
    for part in (rows[:0:-1] + rows[:1], rows[2:]):
        spark.createDataFrame(part, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_feed_ingest(spark, landing, store, f"{scratch}/ckpt", f"{scratch}/q", trigger="availableNow").awaitTermination()
    assert [(r[0], r[1]) for r in stored_rows(store)] == [("b", 3.0), ("c", 3.0), ("d", 3.0)]
    rejected = spark.read.parquet(f"{scratch}/q").collect()
    assert sorted((r.snapshot_id, r.position, r.reason) for r in rejected) == [(1, 0, "magnitude"), (3, 2, "event_id")]
    assert all(r.feature_json for r in rejected)


def test_many_small_snapshots_share_a_micro_batch(spark, scratch):
    for seq in range(40):
        land_snapshot(f"{scratch}/landing", seq, doc(feature(f"e{seq % 7}", mag=float(seq))))
    query = jobs.run_feed_dedup_horizon(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt", trigger="availableNow")
    query.awaitTermination()
    assert sorted((r.event_id, r.magnitude) for r in spark.read.parquet(f"{scratch}/out").collect()) == [
        (f"e{n}", float(n)) for n in range(7)]
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    query = jobs.run_feed_publish(spark, f"{scratch}/landing", f"{scratch}/sent", f"{scratch}/sent-ckpt", trigger="availableNow")
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
