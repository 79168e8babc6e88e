"""Removing rows that were landed or exported twice.

Copies are identical rows sharing a key (a snapshot id, a partition and
offset). They are rare, so instead of a ``distinct`` that shuffles every row
(whole documents, for the feed), the keys that occur more than once are found
with a narrow key-only aggregate. Rows with other keys pass through untouched,
and only the copied rows are deduplicated. The copied-key set is broadcast
after a size check; beyond the limit a plain ``distinct`` is used.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.config import BROADCAST_ROW_LIMIT

# A file's path is long, so fewer of them are broadcast.
PATH_ROW_LIMIT = BROADCAST_ROW_LIMIT // 8


def drop_copies(df: DataFrame, key: list[str], row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per ``key`` for a frame whose rows sharing a key are identical."""
    copied = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    copied = copied.persist()
    try:
        if copied.limit(row_limit + 1).count() > row_limit:
            return df.distinct()
        keys = copied.checkpoint(eager=True)
    finally:
        copied.unpersist()
    # At most row_limit keys (checked above).
    single = df.join(F.broadcast(keys), key, "left_anti")
    doubled = df.join(F.broadcast(keys), key, "left_semi").distinct()
    return single.unionByName(doubled)


def drop_stored_copies(rows: DataFrame, key: list[str], row_limit: int = PATH_ROW_LIMIT) -> DataFrame:
    """:func:`drop_copies` for rows as they are read from Parquet files, whose wide columns are read once.

    Of each copied key the row that comes first by file and position stays. Rows that come from elsewhere have no such
    place and go to :func:`drop_copies`, as they do when more than ``row_limit`` keys are copied."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = rows.select("*", place.alias("_place"))
    except AnalysisException:
        return drop_copies(rows, key)
    copied = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_kept")).where("_n > 1").drop("_n").persist()
    try:
        if copied.limit(row_limit + 1).count() > row_limit:
            return drop_copies(rows, key)
        kept = copied.checkpoint()
    finally:
        copied.unpersist()
    # At most row_limit keys (checked above).
    return placed.join(F.broadcast(kept), key, "left").where("_kept IS NULL OR _kept = _place").select(*rows.columns)
