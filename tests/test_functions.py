"""Column functions on hand-made values."""

import math

from pyspark.sql import functions as F

from tremor.functions import display, feature, geo, measures, time as tfn
from tremor.operators.messages import decode_messages


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_grid_size():
    assert [geo.grid_size(r) for r in (10, 50, 100, 200)] == [0.09, 0.45, 0.901, 1.802]


def test_grid_size_column_matches(spark):
    got = one(spark, geo.grid_size_col(F.col("r")).cast("double"), [(10,), (50,), (100,), (200,)], "r int")
    assert got == [0.09, 0.45, 0.901, 1.802]


def test_cell_index_edges(spark):
    coords = [(0.224,), (0.225,), (-0.225,), (2.925,), (179.9,), (-179.9,)]
    got = one(spark, geo.cell_index(F.col("c"), 0.45), coords, "c double")
    assert got == [0, 1, -1, 7, 400, -400]


def test_cell_centre_exact(spark):
    got = one(spark, geo.cell_centre(F.col("i"), 0.45), [(13,), (-400,)], "i long")
    assert got == [5.85, -180.0]


def test_cell_index_of_a_null_coordinate_is_null(spark):
    assert one(spark, geo.cell_index(F.col("c"), 0.09), [(1e12,), (None,)], "c double") == [11111111111111, None]


def test_bands(spark):
    mags = [(-1.0,), (3.99,), (4.0,), (5.0,), (6.0,), (7.0,), (None,), (float("nan"),)]
    got = one(spark, display.magnitude_band(F.col("m"))["band"], mags, "m double")
    assert got == ["green", "green", "yellow", "orange", "red", "purple", "grey", "grey"]


def test_band_colours(spark):
    row = spark.createDataFrame([(7.5,)], "m double").select(display.magnitude_band(F.col("m")).alias("b")).first()
    assert (row.b.color_r, row.b.color_g, row.b.color_b, row.b.color_a) == (190, 0, 245, 240)


def test_marker_radius(spark):
    mags = [(None,), (float("nan"),), (2.0,), (5.0,), (-3.0,)]
    got = one(spark, display.marker_radius(F.col("m")), mags, "m double")
    assert got == [35000.0, 35000.0, 35000.0, 175000.0, 63000.0]


def test_glow_color(spark):
    got = one(spark, display.glow_color(F.array(F.lit(1), F.lit(2), F.lit(3), F.lit(4))), [(1,)], "x int")
    assert got == [[1, 2, 3, 28]]


def test_labels(spark):
    df = spark.createDataFrame([(4.25, 4.35, 12345, 50.0)], "a double, b double, n long, d double")
    row = df.select(
        display.magnitude_label(F.col("a"), 1), display.magnitude_label(F.col("b"), 1),
        display.count_label(F.col("n")), display.depth_label(F.col("d")),
        display.magnitude_label(F.lit(None).cast("double"), 2),
    ).first()
    assert tuple(row) == ("M 4.2", "M 4.3", "12,345", "50.0 km", None)


def test_time_label_cuts_to_seconds(spark):
    got = one(spark, tfn.time_label(F.col("t")), [(tfn.resolve_as_of("2024-01-01T12:00:00.999"),)], "t timestamp")
    assert got == ["2024-01-01 12:00:00"]


def test_parse_event_time(spark):
    got = one(spark, tfn.parse_event_time(F.col("s")),
              [("2024-01-30T14:00:00+02:00",), ("bad",), ("2024-13-45T99:00:00+00:00",)], "s string")
    assert got[0].isoformat() == "2024-01-30T12:00:00"
    assert got[1:] == [None, None]


def test_tsunami_flag(spark):
    got = one(spark, feature.tsunami_flag(F.col("x")), [(None,), (0,), (1,), (2,)], "x long")
    assert got == [False, False, True, True]


def test_coordinates_need_three(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0, 2.0],), (None,)], "c array<double>")
    rows = df.select(*[v.alias(k) for k, v in feature.split_coordinates(F.col("c")).items()]).collect()
    assert [tuple(r) for r in rows] == [(1.0, 2.0, 3.0), (None, None, None), (None, None, None)]


def test_duration_halves_up(spark):
    df = spark.createDataFrame([(0, 150_000_000), (0, 89_999_999), (0, 90_000_000)], "a long, b long")
    got = df.select(measures.duration_minutes(F.timestamp_micros("a"), F.timestamp_micros("b"))).collect()
    assert [r[0] for r in got] == [3, 1, 2]


def test_mean_tenths_rounds_half_away_from_zero(spark):
    # (sum of micro-magnitudes, count) -> mean to one decimal
    cases = [(8_500_000, 2, 4.3), (-8_500_000, 2, -4.3), (8_499_999, 2, 4.2), (12_750_000, 3, 4.3)]
    df = spark.createDataFrame([(s, c) for s, c, _ in cases], "s long, c long")
    got = [r[0] for r in df.select(measures.mean_tenths(F.col("s"), F.col("c"))).collect()]
    assert got == [e for _, _, e in cases]


def test_float32_narrowing(spark):
    # made-up message values
    rec = spark.createDataFrame([(0, 1, b'{"event_id": "x", "magnitude": 4.1, "latitude": 4.35}')],
                                "partition int, offset long, value binary")
    row = decode_messages(rec, float32=True).first()
    assert row.magnitude == 4.099999904632568
    assert math.isclose(row.latitude, 4.349999904632568, rel_tol=0, abs_tol=1e-15)


def test_magnitude_micros_exact_halves(spark):
    vals = [(4.0000005,), (-4.0000005,), (1.23,), (4.35,), (0.0,), (None,), (float("nan"),), (2.5e-7,)]
    got = one(spark, measures.magnitude_micros(F.col("m")), vals, "m double")
    assert got == [4000001, -4000001, 1230000, 4350000, 0, None, None, 0]


def test_cell_index_agrees_with_decimal_rule(spark):
    import random
    rng = random.Random(7)
    grids = [0.09, 0.45, 0.901, 1.802, 0.126]
    coords = [round(rng.uniform(-180, 180), rng.choice([1, 2, 3, 4])) for _ in range(3000)]
    coords += [g * (k + 0.5) for g in grids for k in range(-50, 50)]
    rows = [(c, g) for c in coords for g in grids]
    df = spark.createDataFrame(rows, "c double, g double")
    exact = F.round((F.col("c") / F.col("g")).cast("decimal(18,10)"), 0).cast("long")
    bad = df.where(geo.cell_index(F.col("c"), F.col("g")) != exact).count()
    assert bad == 0


def test_width_rule_python_and_column_agree(spark):
    from tremor.operators.analytics import histogram_width_units, width_units
    cases = [(0, 0), (250_000_000, 700_000_000), (0, 28 * 20_000_000), (0, 28 * 20_000_000 + 1), (-90_000_000, 900_000_000), (5, 105)]
    df = spark.createDataFrame(cases, "lo long, hi long")
    got = [r[0] for r in df.select(histogram_width_units(F.col("lo"), F.col("hi"), F.lit(28))).collect()]
    assert got == [width_units(lo, hi, 28) for lo, hi in cases]
    assert width_units(0, 28 * 20_000_000, 28) == 20_000_000 and width_units(0, 28 * 20_000_000 + 1, 28) == 50_000_000
