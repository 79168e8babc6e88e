"""Connected components of a graph whose nodes are values of any type that can be hashed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.session import new_work_dir
from tremor.sources.files import ReplacedFolders


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``): equal roots, one component.

    Each round sends every node to the neighbour with the smallest hash (or to
    itself) and merges the nodes that were sent together. The hash changes with
    the round, so a chain shrinks by a constant factor each time.

    Rounds hand their tables on as files, not as checkpoints. These would keep the size that was estimated for
    them, and as each join multiplies the estimates, the numbers get so long that planning never ends.
    """
    spark = edges.sparkSession
    folders = {name: ReplacedFolders(spark, new_work_dir(spark, f"components-{name}")) for name in ("edges", "labels", "step")}
    turn = 0

    def settled(name: str, rows: DataFrame) -> DataFrame:
        path = folders[name].new(turn)
        rows.write.parquet(path)
        folders[name].drop_older()
        return spark.read.schema(rows.schema).parquet(path)

    edges = settled("edges", edges.where("a <> b").distinct())
    both = edges.select("a").union(edges.select("b")).distinct()
    labels = settled("labels", both.select(F.col("a").alias("node"), F.col("a").alias("root")))
    while not edges.isEmpty():
        turn += 1
        around = edges.union(edges.select("b", "a"))
        a, b = (F.struct(F.xxhash64(F.lit(turn), c).alias("hash"), F.col(c).alias("to")) for c in ("a", "b"))
        step = settled("step", around.groupBy("a").agg(F.least(F.min(a), F.min(b)).alias("m")).select(
            F.col("a").alias("root"), F.col("m.to").alias("to")))
        labels = settled("labels", labels.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        edges = settled("edges", edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
                        .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                        .where("a <> b").distinct())
    return labels
