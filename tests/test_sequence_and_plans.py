"""Global numbering without a single-task window, and plan shapes."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tremor.operators.sequence import with_sequence
from tremor.plans import dashboard


def test_sequence_matches_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("v"))
    got = with_sequence(df, [F.col("k")], "seq", running_sums={"total": "v"}, partitions=5)
    expected = df.select("k", F.row_number().over(Window.orderBy("k")).alias("seq"),
                         F.sum("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    assert sorted(map(tuple, got.select("k", "seq", "total").collect())) == sorted(map(tuple, expected.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_prunes_partitions_and_pushes_time(spark, sf001):
    plan = _plan(dashboard.map_layer(spark, sf001))
    assert "PushedFilters" in plan and "event_time" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_rows_use_top_k(spark, sf001):
    plan = _plan(dashboard.recent_events(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_swarm_plan_has_partial_aggregation(spark, sf001):
    plan = _plan(dashboard.detect_swarms(spark, sf001))
    assert "partial_count" in plan and "BatchEvalPython" not in plan


def test_event_cells_has_no_shuffle(spark, sf001):
    assert "Exchange" not in _plan(dashboard.event_cells(spark, sf001))
