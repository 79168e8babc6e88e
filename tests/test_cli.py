"""The command-line runner."""

import pytest

from tremor.__main__ import JOBS, main


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    main(["swarm_report", sf001, "--as-of", "2024-01-31T00:00:00", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_rejects_a_clock_for_replays(sf001):
    with pytest.raises(SystemExit):
        main(["views_kpis", sf001, "--as-of", "now"])


def test_lists_the_batch_jobs():
    assert {"swarm_report", "views_kpis", "message_decode", "magnitude_completeness"} <= set(JOBS)
