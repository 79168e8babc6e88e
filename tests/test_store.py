"""Insert-if-absent on a partitioned parquet store."""

from datetime import datetime

from tests.events import WORKED, event, frame
from tremor.schemas import EVENT_FIELDS
from tremor.sources.store import EventStore


def test_missing_store_reads_empty(spark, scratch):
    assert EventStore(spark, f"{scratch}/none").scan().count() == 0


def test_insert_twice_equals_once(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    rows = frame(spark, WORKED).select(*EVENT_FIELDS)
    first = store.insert_if_absent(rows, datetime(2024, 2, 1))
    assert first.count() == 9
    again = store.insert_if_absent(rows, datetime(2024, 2, 2))
    assert again.count() == 0
    stored = store.scan()
    assert stored.count() == 9
    assert {r.ingested_at for r in stored.select("ingested_at").distinct().collect()} == {datetime(2024, 2, 1)}


def test_stored_id_on_another_date_is_not_inserted(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    store.insert_if_absent(frame(spark, [event("x", "2024-01-10 00:00:00", 1.0, 2.0, 3.0, 1.0)]).select(*EVENT_FIELDS))
    moved = frame(spark, [event("x", "2024-01-12 00:00:00", 1.0, 2.0, 5.0, 1.0),
                          event("y", "2024-01-12 00:00:00", 1.0, 2.0, 5.0, 1.0)]).select(*EVENT_FIELDS)
    added = store.insert_if_absent(moved)
    assert [r.event_id for r in added.collect()] == ["y"]
    assert store.scan().where("event_id = 'x'").first().magnitude == 3.0


def test_partitioned_by_event_date(spark, scratch):
    import os
    store = EventStore(spark, f"{scratch}/store")
    store.insert_if_absent(frame(spark, WORKED).select(*EVENT_FIELDS))
    assert sorted(d for d in os.listdir(f"{scratch}/store") if d.startswith("event_date=")) == [
        "event_date=2024-01-30", "event_date=2024-01-31"]


def test_large_batch_path_gives_same_rows(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    store.insert_if_absent(frame(spark, WORKED[:4]).select(*EVENT_FIELDS))
    added = store.insert_if_absent(frame(spark, WORKED).select(*EVENT_FIELDS), row_limit=2)
    assert sorted(r.event_id for r in added.collect()) == ["a4", "b1", "b2", "b3", "f1"]


def test_scan_events_and_publish_round_trip(spark, scratch):
    from tremor.operators.messages import decode_messages
    from tremor.operators.window import newest_first
    from tremor.sources.messages import publish_events
    from tremor.sources.store import scan_events

    assert scan_events(spark, f"{scratch}/absent").count() == 0
    events = frame(spark, WORKED).select(*EVENT_FIELDS)
    assert [r.event_id for r in newest_first(events).limit(3).collect()] == ["f1", "b3", "b2"]
    publish_events(events, {"format": "parquet", "path": f"{scratch}/topic"})
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.where("key is not null").count() == 0
    records = published.selectExpr("0 as partition", "monotonically_increasing_id() as offset", "value")
    back = decode_messages(records).select(*EVENT_FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))
