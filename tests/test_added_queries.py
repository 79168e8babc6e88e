"""Queries added for monitoring: feed revisions and ingest delay."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tremor.plans import feed, monitoring
from tremor.plans.sql import statement


def test_feed_revisions_matches_sql(spark, sf001):
    assert_same(feed.feed_revisions(spark, sf001), statement("feed_revisions"), sf001)


def test_ingest_delay_against_exact_percentiles(spark, sf001):
    got = {r.event_date: r for r in monitoring.ingest_delay(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT event_date, count(*), min(d), max(d), "
        "quantile_disc(d, 0.5), quantile_disc(d, 0.95), count(*) FILTER (WHERE d > 86400) "
        "FROM (SELECT event_date, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS d "
        "      FROM quake_events WHERE ingested_at IS NOT NULL) GROUP BY event_date", sf001)
    assert len(got) == len(exact)
    for day, n, lo, hi, med, p95, late in exact:
        r = got[day]
        assert (r.events, r.stored_after_a_day) == (n, late)
        assert r.min_delay_s == pytest.approx(lo) and r.max_delay_s == pytest.approx(hi)
        # Sketch percentiles: rank error at most n / accuracy, so with a few
        # thousand rows per day the value is one of the neighbouring delays.
        assert abs(r.median_delay_s - med) <= max(1.0, 0.05 * abs(med))
        assert abs(r.p95_delay_s - p95) <= max(1.0, 0.05 * abs(p95))


def test_ingest_delay_handles_odd_rows(spark, odd_dir):
    rows = monitoring.ingest_delay(spark, odd_dir).collect()
    assert sum(r.events for r in rows) == spark.read.parquet(f"{odd_dir}/quake_events.parquet").where(
        F.col("ingested_at").isNotNull()).count()


def test_swarm_timeline_matches_sql(spark, sf001):
    from tremor.plans import dashboard
    assert_same(dashboard.swarm_timeline(spark, sf001), statement("swarm_timeline"), sf001)


def test_swarm_timeline_sums_to_swarm_counts(spark, sf001):
    from tremor.plans import dashboard
    per_cell = dashboard.swarm_timeline(spark, sf001).groupBy("latitude", "longitude").agg(F.sum("event_count").alias("n"))
    report = dashboard.swarm_report(spark, sf001).select("latitude", "longitude", F.col("event_count").alias("n"))
    assert sorted(map(tuple, per_cell.collect())) == sorted(map(tuple, report.collect()))


def test_magnitude_completeness_matches_sql(spark, sf001):
    assert_same(monitoring.magnitude_completeness(spark, sf001), statement("magnitude_completeness"), sf001)


def test_magnitude_completeness_on_odd_rows(spark, odd_dir):
    assert_same(monitoring.magnitude_completeness(spark, odd_dir), statement("magnitude_completeness"), odd_dir)
