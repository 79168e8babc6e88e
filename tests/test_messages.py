"""Topic decoding, rejection and first-valid rules on made-up records."""

import json

from pyspark.sql import functions as F

from tremor.functions.codec import encode_message_bytes
from tremor.operators.messages import decode_messages, first_valid
from tremor.plans.topic import quarantine_of, rebuild_of, revisions_of
from tremor.schemas import EVENT_FIELDS


def msg(eid="e1", mag=4.2, time="2024-01-30T23:00:00+00:00", lat=35.0, lon=139.4, **extra):
    m = {"event_id": eid, "magnitude": mag, "place": "Site", "event_time": time, "latitude": lat,
         "longitude": lon, "depth_km": 10.0, "alert": None, "tsunami": False, "sig": 5,
         "mag_type": "ml", "title": "M 4.2 - Site"}
    m.update(extra)
    return json.dumps(m).encode()


def records(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


# Made-up topic records, including broken ones.
VALUES = [
    b'{"event_id": "e0", "magn',                         # cut off
    b"not json",
    b"\xff\xfe{\"event_id\": \"e9\"}",                     # invalid UTF-8
    None,
    msg(mag="x"),
    msg(eid=None),
    msg(tsunami=1, sig=3.5, net="zz"),
    msg(time="2024-01-30T14:00:00+02:00", eid="e2"),
    msg(time="bad", eid="e3"),
    msg(lat=None, eid="e4"),
    msg(eid="e2", mag=5.0),
]


def test_decode_rules(spark):
    rows = {r.offset: r for r in decode_messages(records(spark, VALUES)).collect()}
    assert all(rows[i].event_id is None for i in range(4))
    assert rows[4].magnitude is None and rows[4].event_id == "e1"
    assert rows[5].event_id is None
    assert (rows[6].tsunami, rows[6].sig, rows[6].magnitude) == (None, None, 4.2)
    assert rows[7].event_time.isoformat() == "2024-01-30T12:00:00"
    assert rows[8].event_time is None


def test_quarantine(spark):
    q = quarantine_of(records(spark, VALUES)).orderBy("offset").collect()
    assert [(r.offset, r.event_id, r.reason) for r in q] == [(8, "e3", "event_time"), (9, "e4", "latitude")]
    assert json.loads(q[0].value_text)["event_time"] == "bad"


def test_first_valid_wins(spark):
    rebuilt = {r.event_id: r for r in rebuild_of(records(spark, VALUES)).collect()}
    assert set(rebuilt) == {"e1", "e2"}
    assert rebuilt["e2"].magnitude == 4.2             # the later 5.0 is ignored
    assert str(rebuilt["e2"].event_date) == "2024-01-30"


def test_first_valid_skips_invalid_first(spark):
    vals = [msg(eid="k", lat=None), msg(eid="k", mag=3.0), msg(eid="k", mag=6.0)]
    got = first_valid(decode_messages(records(spark, vals))).collect()
    assert [(r.event_id, r.magnitude, r.offset) for r in got] == [("k", 3.0, 1)]


def test_revisions(spark):
    vals = [msg(eid="k", mag=3.0), msg(eid="k", mag=3.0), msg(eid="k", mag=3.5), msg(eid="z")]
    got = revisions_of(records(spark, vals)).collect()
    assert [(r.event_id, r.versions, r.distinct_versions, r.first_magnitude, r.last_magnitude) for r in got] == [
        ("k", 3, 2, 3.0, 3.5)]


def test_encode_then_decode_round_trips(spark):
    vals = [msg(eid="r1"), msg(eid="r2", place="Zürich \"quoted\"", alert="red", tsunami=True, depth_km=None)]
    decoded = decode_messages(records(spark, vals))
    encoded = decoded.select("partition", "offset", encode_message_bytes().alias("value"))
    again = decode_messages(encoded)
    cols = ["partition", "offset"] + EVENT_FIELDS
    assert sorted(map(tuple, decoded.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))
    text = encoded.select(F.col("value").cast("string")).first()[0]
    assert '"alert":null' in text and '"depth_km":10.0' in text
