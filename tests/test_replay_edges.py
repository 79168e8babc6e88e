"""Per-render replay against a brute force on built rows with bucket edge cases."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.events import event, frame
from tremor.operators import replay
from tremor.schemas import VIEW_SCHEMA

HOURS = {"Last 1 hour": 1, "Last 6 hours": 6, "Last 24 hours": 24, "Last 7 days": 168}
BASE = datetime(2024, 1, 30, 12, 0, 0)

# Made-up events: a dense cell, events exactly on hour boundaries and exactly
# on a view's lower bound, one far in the past and one in the future.
EVENTS = [event(f"c{i}", str(BASE - timedelta(minutes=7 * i)), 10.0, 20.0, 2.0 + i / 10, 5.0) for i in range(12)]
EVENTS += [
    event("h1", "2024-01-30 11:00:00", 10.0, 20.0, 4.4, None),
    event("h2", "2024-01-30 10:00:00", -5.0, 100.0, 6.1, 30.0),
    event("lb", "2024-01-30 11:29:59.5", 10.01, 20.01, 3.3, 1.0),
    event("old", "2024-01-20 00:00:00", 10.0, 20.0, 9.0, 1.0),
    event("fut", "2024-02-02 00:00:00", 10.0, 20.0, 1.0, 1.0),
]

# Made-up renders: a lower bound exactly on an event, one exactly on an hour,
# two with equal clocks and settings, and one whose window holds only the future event.
VIEWS = [
    (1, datetime(2024, 1, 30, 12, 29, 59, 500000), "s", "Last 1 hour", True, 60, 3, 50, 1),
    (2, datetime(2024, 1, 30, 12, 0, 0), "s", "Last 1 hour", True, 60, 3, 50, 2),
    (3, datetime(2024, 1, 30, 13, 0, 0), "s", "Last 6 hours", True, 60, 2, 10, 3),
    (4, datetime(2024, 1, 30, 13, 0, 0), "s", "Last 6 hours", True, 60, 2, 10, 3),
    (5, datetime(2024, 2, 1, 0, 0, 0), "s", "Last 24 hours", False, 30, 3, 200, 24),
    (6, datetime(2024, 1, 30, 12, 0, 0), "s", "Last 7 days", True, 300, 5, 50, 24),
]


def in_window(view_time, hours):
    lower = view_time - timedelta(hours=hours)
    return [e for e in EVENTS if e[3] >= lower]


def test_kpis_match_brute_force(spark):
    got = {r.view_id: r for r in replay.window_kpis(frame(spark, EVENTS), spark.createDataFrame(VIEWS, VIEW_SCHEMA)).collect()}
    for v in VIEWS:
        rows = in_window(v[1], HOURS[v[3]])
        r = got[v[0]]
        assert r.event_count == len(rows), v
        assert r.max_magnitude == (max(e[1] for e in rows) if rows else None)
        depths = [e[6] for e in rows if e[6] is not None]
        assert (r.avg_depth_km is None) == (not depths)
        if depths:
            assert abs(r.avg_depth_km - sum(depths) / len(depths)) < 1e-9


def test_swarm_counts_match_brute_force(spark):
    from tremor.functions.geo import grid_size
    got = replay.window_swarms(frame(spark, EVENTS), spark.createDataFrame(VIEWS, VIEW_SCHEMA)).collect()
    per_view = {}
    for r in got:
        per_view.setdefault(r.view_id, {})[(r.latitude, r.longitude)] = r.event_count
    for v in VIEWS:
        grid = grid_size(v[7])
        cells = {}
        for e in in_window(v[1], v[8]):
            key = (round(e[4] / grid), round(e[5] / grid))
            cells[key] = cells.get(key, 0) + 1
        want = {k: n for k, n in cells.items() if n >= v[6]}
        assert sorted(per_view.get(v[0], {}).values()) == sorted(want.values()), v


def test_recent_rows_match_brute_force(spark):
    got = replay.window_recent(frame(spark, EVENTS), spark.createDataFrame(VIEWS, VIEW_SCHEMA), n=5).collect()
    for v in VIEWS:
        rows = sorted(in_window(v[1], HOURS[v[3]]), key=lambda e: (-e[3].timestamp(), e[0]))[:5]
        mine = [r.event_id for r in sorted((r for r in got if r.view_id == v[0]), key=lambda r: r.rank)]
        assert mine == [e[0] for e in rows], v


def test_histogram_totals_match_window_counts(spark):
    views = spark.createDataFrame(VIEWS, VIEW_SCHEMA)
    hist = replay.window_histograms(frame(spark, EVENTS), views).groupBy("view_id").agg(
        F.sum("event_count").alias("n")).collect()
    totals = {r.view_id: r.n for r in hist}
    for v in VIEWS:
        assert totals.get(v[0], 0) == len(in_window(v[1], HOURS[v[3]])), v
