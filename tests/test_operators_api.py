"""Landed feed files, quality rules and the recent-table re-sort."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.events import WORKED, frame
from tests.test_feed import doc, feature
from tremor.operators.analytics import recent_events, recent_events_sorted
from tremor.operators.feed import explode_features
from tremor.operators.quality import (
    ConstraintViolation, apply_defaults, check_constraints, drop_incomplete, new_events,
)
from tremor.operators.window import events_in_window
from tremor.schemas import EVENT_FIELDS, EVENT_SCHEMA
from tremor.sources.feed import read_feed


def test_read_landed_feed_files(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/a.geojson", "w") as fh:
        fh.write(doc(feature("x"), feature("y")).replace(", ", ",\n"))   # multi-line document
    with open(f"{scratch}/feed/b.geojson", "w") as fh:
        fh.write('{"features": [')                                         # cut off
    snaps = read_feed(spark, f"{scratch}/feed")
    assert snaps.count() == 2
    feats = explode_features(snaps).collect()
    assert sorted(json.loads(r.feature_json)["id"] for r in feats) == ["x", "y"]


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_check_constraints_quarantine_and_fail(spark):
    base = frame(spark, WORKED).select(*EVENT_FIELDS)
    broken = base.withColumn("latitude", F.when(F.col("event_id") == "a1", None).otherwise(F.col("latitude")))
    valid, rejected = check_constraints(broken)
    assert valid.count() == 8
    assert [(r.event_id, r.reject_reason) for r in rejected.collect()] == [("a1", "latitude")]
    with pytest.raises(ConstraintViolation):
        check_constraints(broken, on_invalid="fail")
    check_constraints(base, on_invalid="fail")


def test_drop_incomplete_and_defaults(spark):
    base = frame(spark, WORKED).select(*EVENT_FIELDS)
    holed = base.withColumn("magnitude", F.when(F.col("event_id") == "a0", None).otherwise(F.col("magnitude")))
    assert drop_incomplete(holed).count() == 8
    stamped = apply_defaults(base.drop("tsunami")).collect()
    assert {r.tsunami for r in stamped} == {False} and len({r.ingested_at for r in stamped}) == 1


def test_new_events_small_and_large_paths(spark):
    base = frame(spark, WORKED).select(*EVENT_FIELDS)
    stored = base.where(F.col("event_id").isin("a0", "b1")).select("event_id")
    for small in (True, False):
        got = sorted(r.event_id for r in new_events(base, stored, small).collect())
        assert got == ["a1", "a2", "a3", "a4", "b2", "b3", "f1"]


def test_recent_resort_by_any_column(spark):
    recent = recent_events(events_in_window(frame(spark, WORKED), 24, "2024-01-31T00:00:00"), 4)
    by_depth = recent_events_sorted(recent, "depth_km", ascending=True).orderBy("sort_rank").collect()
    assert [r.event_id for r in by_depth] == ["f1", "b3", "b2", "b1"]   # equal depths keep rank order


def test_read_landed_feed_files_as_a_stream(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    for i, ids in enumerate([("x", "y"), ("y", "z")]):
        path = f"{scratch}/feed/{i}.geojson"
        with open(path, "w") as fh:
            fh.write(doc(*[feature(fid) for fid in ids]))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = explode_features(read_feed(spark, f"{scratch}/feed", streaming=True))
    query = (stream.writeStream.format("memory").queryName("landed_feed_features")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.sql("SELECT snapshot_id, position, feature_json FROM landed_feed_features").collect()
    assert len(rows) == 4 and len({r.snapshot_id for r in rows}) == 2
    assert sorted(json.loads(r.feature_json)["id"] for r in rows) == ["x", "y", "y", "z"]
