"""Copies in stored files: one of each stays, and wide columns are read once."""

from tremor.operators.copies import drop_stored_copies
from tremor.operators.messages import distinct_records
from tremor.sources.tables import read_topic


def test_one_of_each_stays(spark, scratch):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (2, "b"), (None, "d")]
    made = spark.createDataFrame(rows, "k long, v string")
    made.repartition(3).write.parquet(f"{scratch}/rows")
    made.coalesce(1).where("k = 3").write.mode("append").parquet(f"{scratch}/rows")  # the same row in another file
    stored = spark.read.parquet(f"{scratch}/rows")
    for frame, limit in [(stored, 10), (stored, 1), (made, 10), (stored.where("k < 9 OR k IS NULL").select("v", "k"), 10)]:
        kept = drop_stored_copies(frame, ["k"], limit)
        assert kept.columns == frame.columns
        assert sorted(((r.k, r.v) for r in kept.collect()), key=str) == [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    assert drop_stored_copies(stored.where("k > 9"), ["k"]).count() == 0


def test_values_are_scanned_once(spark, sf0001):
    plan = distinct_records(read_topic(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
