"""Dashboard operators on a worked example with known answers."""

from pyspark.sql import functions as F

from tests.events import WORKED, frame
from tremor.operators import analytics, swarms
from tremor.operators.window import events_in_window

AS_OF = "2024-01-31T00:00:00"


def test_one_hour_swarm(spark):
    got = swarms.detect_swarms(frame(spark, WORKED), 1, 3, 50, AS_OF).collect()
    assert [tuple(r) for r in got] == [(35.1, 139.5, 4, 4.3, 4.3, 3)]


def test_split_at_antimeridian_is_kept(spark):
    got = swarms.detect_swarms(frame(spark, WORKED), 1, 2, 50, AS_OF).collect()
    assert sorted((r.latitude, r.longitude, r.event_count) for r in got) == [(0.0, 180.0, 2), (35.1, 139.5, 4)]


def test_kpis_and_labels(spark):
    events = frame(spark, WORKED)
    found = swarms.detect_swarms(events, 1, 3, 50, AS_OF)
    kpis = analytics.kpi_summary(events_in_window(events, 24, AS_OF), found.select(F.count(F.lit(1))).scalar())
    row = kpis.first()
    assert (row.event_count, row.max_magnitude, row.avg_depth_km, row.active_swarms) == (9, 7.0, 50.0, 1)
    labels = analytics.kpi_labels(kpis).first()
    assert tuple(labels) == ("9", "M 7.0", "M 4.72", "50.0 km", 1)


def test_empty_window_gives_one_row(spark):
    events = frame(spark, WORKED)
    kpis = analytics.kpi_summary(events_in_window(events, 1, "2030-01-01T00:00:00"), F.lit(0)).collect()
    assert [tuple(r) for r in kpis] == [(0, None, None, None, 0)]


def test_histogram(spark):
    hist = analytics.magnitude_histogram(events_in_window(frame(spark, WORKED), 24, AS_OF)).collect()
    got = sorted((r.bin_start, r.bin_end, r.event_count) for r in hist)
    assert got == [(2.4, 2.6, 1), (4.2, 4.4, 4), (5.0, 5.2, 2), (6.0, 6.2, 1), (7.0, 7.2, 1)]
    assert sum(r[2] for r in got) == 9


def test_histogram_flat_range(spark):
    rows = [r[:1] + (3.0,) + r[2:] for r in WORKED]
    hist = analytics.magnitude_histogram(events_in_window(frame(spark, rows), 24, AS_OF)).collect()
    assert [(r.bin_start, r.bin_end, r.event_count) for r in hist] == [(3.0, 3.1, 9)]


def test_recent_rows_and_resort(spark):
    recent = analytics.recent_events(events_in_window(frame(spark, WORKED), 24, AS_OF), 3)
    assert [r.event_id for r in recent.orderBy("rank").collect()] == ["f1", "b3", "b2"]
    resorted = analytics.recent_events_sorted(recent).orderBy("sort_rank").collect()
    assert [(r.event_id, r.rank) for r in resorted] == [("b3", 2), ("b2", 3), ("f1", 1)]


def test_inclusive_lower_bound(spark):
    window = events_in_window(frame(spark, WORKED), 1, AS_OF)
    assert sorted(r.event_id for r in window.collect()) == ["a1", "a2", "a3", "a4", "b1", "b2", "b3", "f1"]


def test_map_layer(spark):
    layer = analytics.map_layer(events_in_window(frame(spark, WORKED), 24, AS_OF))
    a1 = layer.where(F.col("event_id") == "a1").first()
    assert (a1.band, a1.radius, a1.glow_radius) == ("yellow", 4.2 * 4.2 * 7000, 4.2 * 4.2 * 7000 * 2.4)
