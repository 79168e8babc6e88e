"""Values far outside the usual range are counted like any other; malformed ones become null."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.events import event, frame
from tremor.functions.feature import tsunami_flag
from tremor.functions.geo import cell_centre, cell_index
from tremor.functions.time import epoch_ms_to_time, parse_event_time
from tremor.operators.analytics import magnitude_histogram
from tremor.operators.messages import decode_messages
from tremor.operators.replay import window_histograms
from tremor.schemas import VIEW_SCHEMA


def test_large_magnitudes_are_counted(spark):
    events = spark.createDataFrame([(1.0,), (4.2,), (10_000.0,), (250_000.0,)], "magnitude double")
    assert magnitude_histogram(events).agg(F.sum("event_count")).first()[0] == 4


@pytest.mark.parametrize("largest", [1e10, 1e11, -3e11, 1e30, 1.7e308])
def test_any_finite_magnitude_is_counted(spark, largest):
    rows = [event("a", "2024-01-30 23:30:00", 1.0, 2.0, 4.2, 1.0), event("b", "2024-01-30 23:40:00", 1.0, 2.0, largest, 1.0),
            event("c", "2024-01-30 23:50:00", 1.0, 2.0, largest, 1.0)]
    view = spark.createDataFrame([(1, datetime(2024, 1, 31), "s", "Last 1 hour", True, 60, 3, 50, 1)], VIEW_SCHEMA)
    for found in (magnitude_histogram(frame(spark, rows)), window_histograms(frame(spark, rows), view)):
        counts = sorted((r.bin_start, r.bin_end, r.event_count) for r in found.collect())
        assert sorted(c for *_, c in counts) == [1, 2] and all(a < b for a, b, _ in counts)
        [(start, end)] = [(a, b) for a, b, c in counts if c == 2]
        assert start <= largest * (1 + 1e-9 * (largest > 0)) and largest * (1 - 1e-9 * (largest > 0)) <= end


def test_far_coordinates_have_cells(spark):
    cells = spark.createDataFrame([(1e9,), (2e9,), (-90.0,)], "c double").select(cell_index(F.col("c"), 0.45).alias("i"))
    rows = cells.select("i", cell_centre(F.col("i"), 0.45).alias("centre")).collect()
    assert [r.i for r in rows] == [2222222222, 4444444444, -200]
    assert abs(rows[0].centre - 1e9) < 0.45 and rows[2].centre == -90.0


def test_times_outside_the_calendar_are_null(spark):
    times = spark.createDataFrame([(9223372036854775807,), (0,), (None,)], "ms long").select(epoch_ms_to_time(F.col("ms")).alias("t"))
    assert [r.t is None for r in times.collect()] == [True, False, True]
    texts = ["2024-01-30T10:00:00.5+02:00", "2024-01-30T10:00:00Z", "2024", "12:30", "2024-01-30T10:00:00", None]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).alias("t"))
    assert [r.t is None for r in times.collect()] == [False, False, True, True, True, True]


def test_tsunami_flag_of_json_text(spark):
    texts = {"0": False, "0.0": False, "false": False, "": False, None: False, "1": True, "0.5": True, "true": True, "yes": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tsunami_flag(F.col("t")).alias("flag"))
    assert {r.t: r.flag for r in rows.collect()} == texts


def test_only_standard_json_is_decoded(spark):
    # Made-up records: single quotes, and magnitudes that aren't numbers.
    values = ["{'event_id': 'a', 'magnitude': 1}", '{"event_id": "b", "magnitude": NaN}', '{"event_id": "c", "magnitude": "NaN"}',
              '{"event_id": "d", "magnitude": 2}']
    records = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert [r.magnitude for r in decode_messages(records).orderBy("offset").collect()] == [None, None, None, 2.0]
