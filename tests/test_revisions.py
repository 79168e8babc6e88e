"""Stored events against the topic and the feed, on made-up records."""

from datetime import datetime

from tests.events import event, frame
from tests.test_feed import doc, feature
from tests.test_messages import msg
from tremor.plans.feed import retractions_of
from tremor.plans.topic import differences_of, revised_events
from tremor.schemas import SNAPSHOT_SCHEMA, TOPIC_RECORD_SCHEMA


def topic(spark, values):
    at = datetime(2024, 1, 30)
    return spark.createDataFrame([(None, v, "t", 0, i, at, 0) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA)


def test_newest_valid_version_replaces_the_stored_one(spark):
    stored = frame(spark, [event("a", "2024-01-30 01:00:00", 1.0, 2.0, 3.0, 4.0), event("b", "2024-01-30 02:00:00", 1.0, 2.0, 3.0, 4.0)])
    sent = topic(spark, [msg(eid="a", mag=5.0), msg(eid="a", mag=6.0), msg(eid="a", mag=None), msg(eid="c", mag=1.0)])
    revised = revised_events(stored, sent)
    rows = {r.event_id: r for r in revised.collect()}
    assert {k: r.magnitude for k, r in rows.items()} == {"a": 6.0, "b": 3.0, "c": 1.0}
    assert rows["a"].ingested_at == datetime(2024, 1, 30, 1) and rows["c"].ingested_at is not None


def test_differences_name_the_fields(spark):
    stored = revised_events(frame(spark, []), topic(spark, [msg(eid="a", mag=4.1), msg(eid="b", mag=4.1)]))
    rounded = stored.selectExpr("* except (magnitude)", "if(event_id = 'a', double(float(4.1)), 4.2D) magnitude")
    rows = differences_of(rounded, topic(spark, [msg(eid="a", mag=4.1), msg(eid="b", mag=4.1)])).collect()
    assert [(r.event_id, r.differences, r.offset) for r in rows] == [("b", ["magnitude"], 1)]


def test_withdrawn_events_are_found_per_feed(spark):
    t = int(datetime(2024, 1, 30, 12).timestamp() * 1000)
    bodies = [("x", doc(feature("a", time=t), feature("b", time=t), feature("old", time=t - 10**9))),
              ("x", doc(feature("b", time=t))), ("x", "no json"), ("y", doc(feature("c", time=t))), ("x", doc(feature("b", time=t)))]
    snaps = spark.createDataFrame([(i, datetime(2024, 1, 30, 13, i), f"{f}/2024/01/30/{i}.geojson", b)
                                   for i, (f, b) in enumerate(bodies)], SNAPSHOT_SCHEMA)
    rows = retractions_of(snaps, frame(spark, [event("a", "2024-01-30 12:00:00", 1.0, 2.0, 3.0, 4.0)])).collect()
    assert [(r.feed, r.event_id, r.missing_since, r.stored) for r in rows] == [("x", "a", datetime(2024, 1, 30, 13, 1), True)]
