"""Only text that is one JSON value as a whole is read."""

import json
from datetime import datetime

import pytest

from tremor.operators.messages import decode_messages
from tremor.plans import feed

OBJECT = '{"event_id":"a","magnitude":1.5,"sig":3}'
# Made-up texts that begin or end like JSON but aren't.
BROKEN = [OBJECT + t for t in (" junk", "}", "]", ",7", "," + OBJECT, ',{"_end":1}]', " //", "\x00")] + [
    OBJECT[:-1], "", "quake", "[" + OBJECT, OBJECT.replace("1.5", "NaN"), OBJECT.replace('"', "'")]


def test_a_message_is_a_whole_object(spark):
    values = [OBJECT, " \n" + OBJECT + "\t ", *BROKEN, "5", "null", f"[{OBJECT}]", '"x"']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    found = {r.offset: (r.event_id, r.magnitude, r.sig) for r in decode_messages(rows).collect()}
    assert found == {i: ("a", 1.5, 3) if i < 2 else (None, None, None) for i in range(len(values))}


def snapshots(spark, bodies):
    at = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)], "snapshot_id long, fetched_at timestamp, body string")


def test_features_keep_their_values(spark):
    features = ["text", '{"id":"a"}', None, 7, 1.5, True, [1, "x"], {"id": "b", "properties": {"mag": 4.1, "place": "Île \"d\""}},
                {"id": 7}, {"id": None}, {"id": "b"}]
    found = feed.feed_features_of(snapshots(spark, [json.dumps({"features": features})])).orderBy("position").collect()
    assert [json.loads(r.feature_json) for r in found] == features
    assert [r.event_id for r in found] == [None] * 7 + ["b", None, None, "b"]


def test_repeated_keys_are_valid(spark):
    found = feed.feed_features_of(snapshots(spark, ['{"features":[{"id":"a","id":"b"}]}'])).first()
    assert found.event_id == "b" and json.loads(found.feature_json) == {"id": "b"}


@pytest.mark.parametrize("tail", ["", " x", "}", "]", ",1"])
def test_the_audit_tells_valid_bodies(spark, tail):
    bodies = ['{"features":{}}', '{"features":[{"id":"a"}]}', "{}", "5", "[1]", "null", '"x"']
    audit = feed.poll_audit_of(snapshots(spark, [b + tail for b in bodies])).orderBy("snapshot_id").collect()
    assert [r.parsed for r in audit] == [not tail] * len(bodies)
    assert [r.features for r in audit] == [0, 0 if tail else 1, 0, 0, 0, 0, 0]
