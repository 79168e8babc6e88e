"""Feed parsing, flattening and first-seen rules on made-up documents."""

import json
from datetime import datetime


from tremor.operators.feed import explode_features, flatten_features
from tremor.plans.feed import (
    considered_features, feed_features_of, lost_events_of, poll_audit_of, publish_of, quarantine_of,
)
from tremor.schemas import SNAPSHOT_SCHEMA


def feature(fid, mag=3.0, time=1706655600000, coords=(139.4, 35.0, 10.0), **props):
    p = {"mag": mag, "place": "Site", "time": time, "tsunami": 0, "sig": 10, "magType": "ml",
         "title": "M - Site", "extra": "ignored"}
    p.update(props)
    f = {"type": "Feature", "properties": p, "geometry": {"coordinates": list(coords)}}
    if fid is not ...:
        f["id"] = fid
    return f


def doc(*features):
    return json.dumps({"type": "FeatureCollection", "metadata": {}, "features": list(features)})


def snapshots(spark, docs):
    rows = [(i + 1, datetime(2024, 1, 30, i, 0, 0), f"landing/{i}.geojson", body) for i, body in enumerate(docs)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


# Made-up feed documents with every kind of defect the job must survive.
DOCS = [
    doc(feature("a", mag=None), feature("b"), feature(...), feature(None), feature("c", coords=(1.0, 2.0))),
    '{"type": "FeatureCollection", "features": [{"id": "x"',  # cut off
    doc(feature("a", mag=5.0), feature("b", mag=9.9), feature("d", time=None), feature("e"), feature("e", mag=1.0)),
    doc(),
    '{"metadata": {}}',
]


def test_explode_keeps_order_and_skips_bad_bodies(spark):
    feats = explode_features(snapshots(spark, DOCS)).orderBy("snapshot_id", "position").collect()
    assert [(r.snapshot_id, r.position) for r in feats] == [(1, i) for i in range(5)] + [(3, i) for i in range(5)]
    assert json.loads(feats[1].feature_json)["id"] == "b"


def test_feature_ids(spark):
    got = feed_features_of(snapshots(spark, DOCS)).where("snapshot_id = 1").orderBy("position").collect()
    assert [r.event_id for r in got] == ["a", "b", None, None, "c"]


def test_flatten_rules(spark):
    missing_props = json.dumps({"id": "p", "geometry": None})
    no_tsunami = feature("t")
    del no_tsunami["properties"]["tsunami"]
    body = doc(feature("a", tsunami=1, sig=3.5), json.loads(missing_props), no_tsunami)
    flat = flatten_features(explode_features(snapshots(spark, [body]))).orderBy("position").collect()
    a, p, t = flat
    assert (a.event_id, a.latitude, a.longitude, a.depth_km, a.tsunami, a.sig) == ("a", 35.0, 139.4, 10.0, True, None)
    assert a.event_time == datetime(2024, 1, 30, 23, 0, 0)
    assert (p.event_id, p.magnitude, p.latitude, p.tsunami) == ("p", None, None, False)
    assert t.tsunami is False


def test_first_seen_comes_before_the_null_check(spark):
    considered = considered_features(snapshots(spark, DOCS))
    firsts = {r.event_id: r for r in considered.where("event_id is not null").collect()}
    assert firsts["a"].magnitude is None          # first version wins, even without a magnitude
    assert firsts["b"].magnitude == 3.0           # the revision to 9.9 is ignored
    assert firsts["e"].magnitude == 3.0           # a repeat within one document: the first position wins
    assert len(considered.where("event_id is null").collect()) == 2


def test_quarantine_reasons(spark):
    q = quarantine_of(considered_features(snapshots(spark, DOCS))).collect()
    got = sorted((r.snapshot_id, r.position, r.event_id, r.reason) for r in q)
    assert got == [(1, 0, "a", "magnitude"), (1, 2, None, "event_id"), (1, 3, None, "event_id"),
                   (1, 4, "c", "latitude"), (3, 2, "d", "event_time")]


def test_copies_count_once(spark):
    snaps = snapshots(spark, DOCS)
    twice = snaps.unionByName(snaps.where("snapshot_id = 1"))
    assert quarantine_of(considered_features(twice)).count() == 5
    assert feed_features_of(twice).count() == 10


def test_lost_events(spark):
    lost = lost_events_of(snapshots(spark, DOCS)).collect()
    assert [(r.event_id, r.reason, r.next_snapshot_id, r.next_position, r.next_magnitude) for r in lost] == [
        ("a", "magnitude", 3, 0, 5.0)]


def test_poll_audit(spark):
    audit = poll_audit_of(snapshots(spark, DOCS)).orderBy("poll_seq").collect()
    got = [(r.snapshot_id, r.poll_seq, r.parsed, r.features, r.new_ids, r.seen_total) for r in audit]
    assert got == [(1, 1, True, 5, 3, 3), (2, 2, False, 0, 0, 3), (3, 3, True, 5, 2, 5),
                   (4, 4, True, 0, 0, 5), (5, 5, True, 0, 0, 5)]


def test_publish_sequence(spark):
    pub = publish_of(snapshots(spark, DOCS)).orderBy("seq").collect()
    assert [(r.seq, r.event_id) for r in pub] == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    assert pub[0].magnitude is None


def test_drop_copies_keeps_one_of_each(spark):
    from tremor.operators.copies import drop_copies
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c")], "k long, v string")
    for limit in (10, 0):
        assert sorted(map(tuple, drop_copies(df, ["k"], row_limit=limit).collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_first_occurrence_is_generic(spark):
    from tremor.operators.feed import first_occurrence
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), (None, 0, "no key"), ("j", 5, "only")],
                               "event_id string, seq int, payload string")
    got = sorted(map(tuple, first_occurrence(df, ["seq"], ["event_id", "payload"]).collect()))
    assert got == [("j", 5, "only"), ("k", 1, "early")]


def test_publish_rerun_skips_published_ids(spark, scratch):
    from tremor.plans.feed import publish_feed
    target = {"format": "parquet", "path": f"{scratch}/topic"}
    snaps = snapshots(spark, DOCS)
    assert publish_feed(snaps.where("snapshot_id = 1"), target).count() == 3
    second = publish_feed(snaps, target)
    assert sorted(r.event_id for r in second.collect()) == ["d", "e"]
    assert spark.read.parquet(f"{scratch}/topic").count() == 5
