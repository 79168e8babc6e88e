"""A set of ids that grows with every small batch and is looked up by every small batch.

Ids are kept in buckets of their hash, and a lookup reads only the buckets of the ids
it asks for. A small batch would leave a small file in most buckets, so new ids
first go to a tail, one file for each batch; after so many batches the tail is sorted
into the buckets and a new one begins. An id may be present twice after an interruption, which
changes no answer, so every step can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.config import BROADCAST_ROW_LIMIT
from tremor.sources.files import make_folder, names_in, path_exists

IDS_PER_BUCKET = 2_000_000
SCHEMA = "event_id string"


class IdTable:
    """The ids below ``path``, in ``buckets``; ``tail_batches`` batches are kept unsorted."""

    def __init__(self, spark: SparkSession, path: str, tail_batches: int = 64):
        self.spark, self.path, self.tail_batches = spark, path.rstrip("/"), tail_batches

    def create(self, ids: DataFrame) -> None:
        """Begin with ``ids``, unless the table exists. Their number sets that of the buckets, for good."""
        if self._layouts():
            return
        buckets = 16
        while buckets < 4096 and buckets * IDS_PER_BUCKET < ids.count():
            buckets *= 2
        self._sort(ids, buckets)
        make_folder(self.spark, f"{self.path}/buckets={buckets}/tail/0")  # only now the table exists

    def exists(self) -> bool:
        return bool(self._layouts())

    def _layouts(self) -> list[int]:
        names = [int(n.split("=")[1]) for n in names_in(self.spark, self.path) if n.startswith("buckets=")]
        return [n for n in names if path_exists(self.spark, f"{self.path}/buckets={n}/tail")]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")

    def _sort(self, ids: DataFrame, buckets: int) -> None:
        placed = ids.select("event_id", self._bucket(buckets).alias("bucket"))
        placed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{self.path}/buckets={buckets}/sorted")

    def _tail(self, buckets: int) -> str:
        tails = f"{self.path}/buckets={buckets}/tail"
        return f"{tails}/{max(map(int, names_in(self.spark, tails)))}"

    def absent(self, rows: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """The ``rows`` whose ``event_id`` the table doesn't hold. Up to ``row_limit`` of them send their ids to the
        buckets these may lie in; more are joined with all buckets. ``rows`` are read several times."""
        [buckets] = self._layouts()
        wanted = {r.bucket: r["count"] for r in rows.groupBy(self._bucket(buckets).alias("bucket")).count().collect()}
        small = sum(wanted.values()) <= row_limit
        base = f"{self.path}/buckets={buckets}/sorted"
        present = set(names_in(self.spark, base))
        folders = [f"bucket={b}" for b in (wanted if small else range(buckets))]
        paths = [f"{base}/{f}" for f in folders if f in present] + [self._tail(buckets)]
        held = self.spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
        if not small:
            return rows.join(held, "event_id", "left_anti")
        held = held.join(F.broadcast(rows.select("event_id")), "event_id", "left_semi")
        return rows.join(F.broadcast(held), "event_id", "left_anti")

    def add(self, ids: DataFrame, count: int = 0) -> None:
        """Add the ids of a batch, as one file. A job of so many ids (``count``) that they would fill a bucket sorts them at once."""
        [buckets] = self._layouts()
        if count > IDS_PER_BUCKET:
            self._sort(ids, buckets)
            return
        tail = self._tail(buckets)
        ids.select("event_id").coalesce(1).write.mode("append").parquet(tail)
        if sum(n.startswith("part-") for n in names_in(self.spark, tail)) >= self.tail_batches:
            self._sort(self.spark.read.schema(SCHEMA).parquet(tail), buckets)
            folder, number = tail.rsplit("/", 1)
            make_folder(self.spark, f"{folder}/{int(number) + 1}")
