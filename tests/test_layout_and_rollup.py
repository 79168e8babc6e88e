"""The compacted event table, and quantiles from the hourly rollup."""

import glob

import numpy as np
import pyarrow.parquet as pq

from tests.events import event, frame
from tests.test_replay_edges import EVENTS, HOURS, VIEWS, in_window
from tremor.operators.layout import compact_events
from tremor.operators.rollup import hourly_rollup, window_quantiles
from tremor.plans import monitoring, replay
from tremor.schemas import VIEW_SCHEMA
from tremor.sources.tables import read_events, read_views


def test_compacting_changes_no_row(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        before, after = read_events(spark, tables), monitoring.event_table_compact(spark, tables)
        assert after.columns == before.columns and after.count() == before.count()
        assert before.exceptAll(after).isEmpty()


def test_a_lookup_by_area_or_magnitude_skips_most_files(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [event(f"e{i}", "2024-01-30 10:00:00", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180)), float(rng.uniform(0, 9)), 5.0)
            for i in range(8000)]
    compact_events(frame(spark, rows).repartition(40), f"{scratch}/compact", rows_per_file=125)
    files = glob.glob(f"{scratch}/compact/event_date=*/*.parquet")
    assert 40 <= len(files) <= 70

    def read(**box):  # files whose statistics leave room for a row in the box
        ranges = []
        for file in files:
            group = pq.ParquetFile(file).metadata.row_group(0)
            stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            ranges.append(all(stats[c].min <= high and stats[c].max >= low for c, (low, high) in box.items()))
        return sum(ranges) / len(files)

    assert read(latitude=(10, 20), longitude=(30, 50)) < 0.3
    assert read(magnitude=(8.5, 9)) < 0.5


def assert_quantiles(found, values, rank):
    assert (found is None) == (not values)
    if values:
        values = np.array(values)
        assert found in values and np.mean(values < found) <= rank + 0.01 and np.mean(values <= found) >= rank - 0.01


def test_edges_of_windows(spark):
    events = EVENTS + [event("far", "9998-01-01 00:00:00", 1.0, 2.0, 3.3, None)]
    found = window_quantiles(hourly_rollup(frame(spark, events)), frame(spark, events), spark.createDataFrame(VIEWS, VIEW_SCHEMA))
    rows = {r.view_id: r for r in found.collect()}
    for view in VIEWS:
        inside = in_window(view[1], HOURS[view[3]]) + events[-1:]
        assert rows[view[0]].event_count == len(inside)
        assert_quantiles(rows[view[0]].magnitude_p50, [e[1] for e in inside], 0.5)
        assert_quantiles(rows[view[0]].depth_p50, [e[6] for e in inside if e[6] is not None], 0.5)


def test_quantiles_match_exact_ranks(spark, sf001):
    events = read_events(spark, sf001).select("event_time", "magnitude", "depth_km").toPandas()
    views = {r.view_id: r for r in read_views(spark, sf001).collect()}
    found = replay.rollup_quantiles(spark, sf001).collect()
    assert len(found) == len(views)
    for row in found:
        view = views[row.view_id]
        inside = events[events.event_time >= np.datetime64(view.viewed_at) - np.timedelta64(HOURS[view.time_window], "h")]
        assert row.event_count == len(inside)
        assert_quantiles(row.magnitude_p50, list(inside.magnitude), 0.5)
        assert_quantiles(row.magnitude_p95, list(inside.magnitude), 0.95)
        assert_quantiles(row.depth_p50, list(inside.depth_km.dropna()), 0.5)
