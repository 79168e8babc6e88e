"""Versions of events, and dashboards as they could have been at the time."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same
from tests.events import event, frame
from tremor.operators.history import event_versions, known_periods, views_as_known
from tremor.plans import replay, topic
from tremor.plans.sql import statement
from tremor.schemas import EVENT_SCHEMA, VIEW_SCHEMA

START = datetime(2024, 1, 30)


def decoded(spark, rows):
    """Made-up records: (minute, offset, event id, magnitude)."""
    events = [(0, o, START + timedelta(minutes=m), i, mag, "Site", START, 1.0, 2.0, None, None, False, 1, "ml", "t") for m, o, i, mag in rows]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA)
    return spark.createDataFrame(events, f"partition int, offset long, timestamp timestamp, {fields}")


RECORDS = [(0, 1, "a", 3.0), (5, 2, "a", 3.0), (9, 3, "a", 4.0), (9, 4, "a", 5.0), (12, 5, "a", 3.0), (3, 6, "a", None), (7, 9, "b", 2.0)]


def test_versions_start_where_values_change(spark):
    found = event_versions(decoded(spark, RECORDS)).orderBy("event_id", "version").collect()
    minutes = [(r.event_id, r.version, *[t and (t - START).seconds // 60 for t in (r.valid_from, r.valid_to)], r.magnitude) for r in found]
    assert minutes == [("a", 1, 0, 9, 3.0), ("a", 2, 9, 12, 5.0), ("a", 3, 12, None, 3.0), ("b", 1, 7, None, 2.0)]


def test_renders_show_what_was_known(spark):
    stored = frame(spark, [event("b", "2024-01-30 00:00:00", 1.0, 2.0, 9.0, 7.0), event("c", "2024-01-29 23:30:00", 1.0, 2.0, 1.0, 3.0)])
    minutes = [-31, 0, 6, 7, 9, 11, 12, 29, 31, 60, 61]
    views = spark.createDataFrame([(i, START + timedelta(minutes=m), "s", "Last 1 hour", True, 60, 2, 50, 1) for i, m in enumerate(minutes)], VIEW_SCHEMA)
    found = views_as_known(known_periods(event_versions(decoded(spark, RECORDS)), stored), views).orderBy("view_id").collect()
    # "b" is stored at 0 with magnitude 9 and revised to 2 at 7; "c" is stored at -30 and leaves the hour after 30.
    shown = {-31: [], 0: [3, 9, 1], 6: [3, 9, 1], 7: [3, 2, 1], 9: [5, 2, 1], 11: [5, 2, 1], 12: [3, 2, 1], 29: [3, 2, 1], 31: [3, 2], 60: [3, 2], 61: []}
    for row, minute in zip(found, minutes, strict=True):
        magnitudes = shown[minute]
        assert (row.event_count, row.max_magnitude) == (len(magnitudes), max(magnitudes, default=None)), minute
        assert row.active_swarms == (len(magnitudes) > 1)


@pytest.mark.parametrize("job", [topic.event_history, replay.views_as_known])
def test_matches_sql(spark, sf001, odd_dir, job):
    for tables in (sf001, odd_dir):
        assert assert_same(job(spark, tables), statement(job.__name__), tables)
