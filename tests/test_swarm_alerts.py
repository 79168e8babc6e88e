"""Alarms on arriving messages against brute force, however the stream is cut."""

import json
from datetime import datetime, timedelta, timezone

import numpy as np

from tests.compare import duckdb_rows
from tremor.functions.geo import grid_size
from tremor.operators.alerts import ARRIVAL, first_arrivals, swarm_alerts
from tremor.operators.messages import decode_messages
from tremor.plans.sql import statement
from tremor.schemas import TOPIC_RECORD_SCHEMA
from tremor.sources.tables import read_topic
from tremor.streaming.alerts import late_events, read_alerts, run_swarm_alerts

START, HOUR = datetime(2024, 1, 30, tzinfo=timezone.utc), timedelta(hours=1)


def made_up_records(n=900):
    """Messages of invented events in three places: some late, some dated ahead, some sent again with other values."""
    rng, at, out = np.random.default_rng(5), START, []
    for i in range(n):
        at += timedelta(seconds=int(rng.integers(0, 240)))
        delay = timedelta(minutes=float(rng.choice([1, 30, 55, 60, 90, -200], p=[.5, .2, .1, .1, .05, .05])))
        event = {"event_id": f"q{rng.integers(n // 2) if i % 5 == 0 else i}", "magnitude": None if i % 17 == 0 else float(rng.integers(0, 50)) / 10,
                 "event_time": (at - delay).isoformat(), "latitude": float(rng.choice([0.0, 10.0, 20.0], p=[.7, .2, .1])), "longitude": 5.0}
        out.append((at, i, event))
    return out


def frame(spark, records):
    rows = [{"value": bytearray(json.dumps(e).encode()), "topic": "t", "partition": 0, "offset": i, "timestamp": at, "timestampType": 0}
            for at, i, e in records]
    return spark.createDataFrame([tuple(r.get(f.name) for f in TOPIC_RECORD_SCHEMA) for r in rows], TOPIC_RECORD_SCHEMA)


def brute_force(records, least):
    seen, arrived, alerts, late = set(), [], set(), set()
    for at, _, e in records:
        if e["magnitude"] is None or e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        time = datetime.fromisoformat(e["event_time"])
        if time < at - HOUR:
            late.add(e["event_id"])
            continue
        arrived.append((e["latitude"], time, e["magnitude"]))
        counting = [a for a in arrived if a[0] == e["latitude"] and a[1] >= at - HOUR]
        if len(counting) == least:
            alerts.add((e["event_id"], at.replace(tzinfo=None), round(e["latitude"] / grid_size(50)), 11,
                        min(a[1] for a in counting).replace(tzinfo=None), max(a[2] for a in counting)))
    return alerts, late


def test_any_cut_of_the_stream_gives_the_same_alerts(spark, scratch):
    records = made_up_records()
    expected, late = brute_force(records, 12)
    assert len(expected) > 10 and late
    for name, cuts in (("one", [900]), ("several", [1, 130, 131, 520, 900])):
        topic, out, done = f"{scratch}/{name}/topic", f"{scratch}/{name}/out", 0
        for cut in cuts:  # each part has a run of its own, from the same checkpoint
            frame(spark, records[done:cut]).coalesce(1).write.mode("append").parquet(topic)
            run_swarm_alerts(spark, {"path": topic}, out, f"{scratch}/{name}/checkpoint", "availableNow", min_events=12).awaitTermination()
            done = cut
        found = [tuple(r) for r in read_alerts(spark, out).select(
            "event_id", "raised_at", "lat_index", "lon_index", "started_at", "max_magnitude").collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert sorted(r.event_id for r in late_events(spark, out).collect()) == sorted(late)


def test_matches_sql(spark, sf001):
    arrivals = first_arrivals(decode_messages(read_topic(spark, sf001), keep=ARRIVAL))
    found = sorted((r.event_id, r.lat_index, r.lon_index, r.started_at, r.max_magnitude) for r in swarm_alerts(arrivals).collect())
    _, rows = duckdb_rows(statement("swarm_alerts"), sf001)
    assert found == sorted((r[0], *r[2:]) for r in rows) and found


def test_no_alerts(spark):
    assert swarm_alerts(first_arrivals(decode_messages(frame(spark, []), keep=ARRIVAL))).count() == 0
