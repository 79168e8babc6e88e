"""Folders on the shared file system, whatever it is."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if it doesn't exist."""
    fs, where = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(where)) if fs.exists(where) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, where = _file_system(spark, path)
    fs.mkdirs(where)


def recorded(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """What ``make()`` gave the first time, and whether that was before this call.

    The rows are written below ``path`` before anybody acts on them. A job that is
    interrupted later finds them there when it is repeated, though ``make()`` might by then give
    something else. An interrupted write doesn't count: each attempt has a folder of its own."""
    for attempt in names_in(spark, path):
        if path_exists(spark, f"{path}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{attempt}"), True
    attempt = f"{path}/{uuid.uuid4().hex}"
    rows = make()
    rows.write.parquet(attempt)
    return spark.read.schema(rows.schema).parquet(attempt), False


def newest_before(spark: SparkSession, path: str, number: int) -> DataFrame | None:
    """The last complete table that :class:`ReplacedFolders` made in ``path`` with a smaller number."""
    earlier = [n for n in names_in(spark, path) if int(n.split("-")[0]) < number and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return spark.read.parquet(f"{path}/{earlier[-1]}") if earlier else None


class ReplacedFolders:
    """Folders of which only the newest counts. Older ones go once a newer one is complete,
    if this object made them; others are left alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._made = spark, path.rstrip("/"), []

    def new(self, number: int) -> str:
        folder = f"{self.path}/{number:012d}-{uuid.uuid4().hex[:8]}"
        self._made.append(folder)
        return folder

    def drop_older(self) -> None:
        """Remove all but the last folder that this object made."""
        while len(self._made) > 1:
            fs, where = _file_system(self.spark, self._made.pop(0))
            fs.delete(where, True)
