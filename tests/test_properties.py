"""Properties over generated inputs (kept small: each example runs Spark jobs)."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tremor.functions.codec import encode_message_bytes
from tremor.operators.analytics import magnitude_histogram
from tremor.operators.messages import decode_messages
from tremor.operators.sequence import with_sequence
from tremor.schemas import EVENT_FIELDS, EVENT_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

magnitudes = st.lists(
    st.one_of(st.floats(-1.0, 9.9, allow_nan=False).map(lambda x: round(x, 2)),
              st.sampled_from([2.5, 4.25, 4.35, 7.0, -0.9])),
    min_size=1, max_size=60)


@SETTINGS
@given(magnitudes)
def test_histogram_counts_sum_to_window(spark, mags):
    df = spark.createDataFrame([(m,) for m in mags], "magnitude double")
    rows = magnitude_histogram(df).collect()
    assert sum(r.event_count for r in rows) == len(mags)
    for m in mags:
        assert any(r.bin_start - 1e-9 <= m < r.bin_end + 1e-9 for r in rows)
    widths = {round(r.bin_end - r.bin_start, 9) for r in rows}
    assert len(widths) == 1


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=300), st.integers(1, 7))
def test_sequence_equals_row_number(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(parts)
    got = with_sequence(df, [F.col("k"), F.col("i")], "seq", partitions=parts)
    want = df.select("k", "i", F.row_number().over(Window.orderBy("k", "i")).alias("seq"))
    assert sorted(map(tuple, got.select("k", "i", "seq").collect())) == sorted(map(tuple, want.collect()))


texts = st.one_of(st.none(), st.text(max_size=20))
doubles = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))
times = st.datetimes(datetime(2000, 1, 1), datetime(2040, 1, 1)).map(
    lambda t: t.replace(tzinfo=timezone.utc).replace(tzinfo=None) - timedelta(microseconds=t.microsecond % 1000))
events = st.tuples(st.text(min_size=1, max_size=12), doubles, texts, times, doubles, doubles, doubles, texts,
                   st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                   texts, texts)


@SETTINGS
@given(st.lists(events, min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    encoded = df.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        encode_message_bytes().alias("value"))
    decoded = decode_messages(encoded).select(*EVENT_FIELDS)
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, df.collect()))
