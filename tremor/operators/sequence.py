"""Global ordinal numbers and running totals without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here rows are range-partitioned on the order, sorted within each partition and
tagged with ``monotonically_increasing_id`` (partition index in the high bits,
position in the low 33 bits). The tagged rows are checkpointed so the
numbering is fixed once and survives executor loss; a per-partition count
table (one row per partition) then gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import ensure_checkpoint_dir

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_sequence(
    df: DataFrame,
    order: list[Column],
    name: str = "seq",
    running_sums: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (make the order total for a stable
    result), and for each ``out: col`` in ``running_sums`` the running sum of
    ``col`` up to and including the row."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    running_sums = running_sums or {}
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_mono", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright("_seq_mono", _POSITION_BITS))
        .withColumn("_seq_pos", F.col("_seq_mono").bitwiseAND(F.lit(_POSITION_MASK)) + 1)
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    part_aggs = [F.count(F.lit(1)).alias("_seq_n")] + [
        F.coalesce(F.sum(src), F.lit(0)).alias(f"_seq_sum_{out}") for out, src in running_sums.items()
    ]
    offsets = tagged.groupBy("_seq_part").agg(*part_aggs)
    offset_cols = [F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_offset")] + [
        F.coalesce(F.sum(f"_seq_sum_{out}").over(earlier), F.lit(0)).alias(f"_seq_offset_{out}")
        for out in running_sums
    ]
    # One row per partition: a bounded broadcast.
    offsets = F.broadcast(offsets.select("_seq_part", *offset_cols))
    out = tagged.join(offsets, "_seq_part").withColumn(name, F.col("_seq_offset") + F.col("_seq_pos"))
    if running_sums:
        within = Window.partitionBy("_seq_part").orderBy("_seq_pos").rowsBetween(Window.unboundedPreceding, 0)
        for out_name, src in running_sums.items():
            out = out.withColumn(
                out_name,
                F.col(f"_seq_offset_{out_name}") + F.coalesce(F.sum(src).over(within), F.lit(0)),
            )
    return out.drop(*[c for c in out.columns if c.startswith("_seq_")])
