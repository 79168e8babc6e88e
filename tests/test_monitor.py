"""The chained monitor on landed GeoJSON files: restarts, interruptions and current results."""

import os

import pandas as pd
import pytest

from tests.events import WORKED, frame
from tests.test_feed import doc, feature
from tests.test_streaming import SNAPS, forget_last_commit
from tremor.operators.messages import decode_messages
from tremor.sources.files import ReplacedFolders
from tremor.sources.messages import publish_events, read_messages
from tremor.sources.store import EventStore
from tremor.streaming import monitor


def land_file(folder, seq, body):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{seq:05d}.geojson"
    with open(path, "w") as out:
        out.write(body)
    os.utime(path, (1_600_000_000 + seq * 2_000_000,) * 2)  # weeks apart: age must not matter


@pytest.fixture()
def world(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    store.append(frame(spark, WORKED))
    results = ReplacedFolders(spark, f"{scratch}/results")

    def run(**options):
        for query in monitor.run_monitor(spark, f"{scratch}/landing", f"{scratch}/topic", store, results, f"{scratch}/ckpt",
                                         f"{scratch}/quarantine", trigger="availableNow", as_of="2024-01-31", **options):
            query.awaitTermination()

    def published():
        return sorted((r.event_id, r.magnitude) for r in decode_messages(read_messages(spark, {"path": f"{scratch}/topic"})).collect())

    return store, results, run, published


def test_events_flow_through_restarts_and_replays(spark, scratch, world):
    store, results, run, published = world
    publish_events(frame(spark, WORKED[:1]).drop("ingested_at", "event_date"), {"path": f"{scratch}/topic"})  # an earlier run's
    land_file(f"{scratch}/landing", 1, doc(feature("a0", mag=9.0), feature("x", coords=())))
    for seq, body in enumerate(SNAPS[:2], start=2):
        land_file(f"{scratch}/landing", seq, body)
    run()
    assert published() == [("a", None), ("a0", 7.0), ("b", 3.0), ("c", 3.0), ("x", 3.0)]
    land_file(f"{scratch}/landing", 4, SNAPS[2])
    run()
    for job in ("publisher", "ingest"):  # the last micro-batch of each job is repeated
        forget_last_commit(f"{scratch}/ckpt/{job}")
        run()
    assert published() == [("a", None), ("a0", 7.0), ("b", 3.0), ("c", 3.0), ("d", 3.0), ("x", 3.0)]
    assert sorted(r.event_id for r in store.scan().collect()) == sorted([w[0] for w in WORKED] + ["b", "c", "d"])
    assert [(r.event_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("x", "latitude")]

    assert len(os.listdir(f"{scratch}/results")) == 1  # nothing of earlier refreshes is left
    kpis = {r.window_hours: r for r in monitor.current_results(spark, f"{scratch}/results", "kpis").collect()}
    stored = store.scan().toPandas()
    for hours, row in kpis.items():
        inside = stored[stored.event_time >= pd.Timestamp("2024-01-31") - pd.Timedelta(hours=hours)]
        assert row.event_count == len(inside) and row.max_magnitude == inside.magnitude.max()
    assert sorted(kpis) == [1, 6, 24, 168]


def test_a_publisher_that_dies_publishes_each_id_once(spark, scratch, world, monkeypatch):
    _, _, run, published = world
    land_file(f"{scratch}/landing", 1, SNAPS[0])
    with monkeypatch.context() as broken:
        def dies(*args):
            raise RuntimeError("interrupted on purpose")
        broken.setattr(monitor.IdTable, "add", dies)
        with pytest.raises(Exception, match="interrupted on purpose"):
            run()
    land_file(f"{scratch}/landing", 2, SNAPS[1])
    run()
    assert published() == [("a", None), ("b", 3.0), ("c", 3.0)]


def test_only_folders_made_here_are_removed(spark, scratch, world):
    store, _, _, _ = world
    for _ in range(2):  # two processes, each with two refreshes
        results = ReplacedFolders(spark, f"{scratch}/results")
        for number in (1, 2):
            monitor.refresh_current(store.scan(), results, number, "2024-01-31")
    assert len(os.listdir(f"{scratch}/results")) == 2
    assert monitor.current_results(spark, f"{scratch}/results", "recent").count() == 9
