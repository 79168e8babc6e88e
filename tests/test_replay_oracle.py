"""Per-render replay jobs against brute-force DuckDB statements."""

import pytest

from tests.compare import assert_same
from tremor.plans import replay
from tremor.plans.sql import statement

JOBS = ["views_recent", "views_swarms", "views_kpis", "views_histogram"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(replay, name)(spark, sf001), statement(name), sf001)


@pytest.mark.parametrize("name", ["views_kpis", "views_histogram"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(replay, name)(spark, odd_dir), statement(name), odd_dir)
