"""The stored event table: insert-only, keyed on event_id, partitioned by event_date.

Parquet has no unique keys, so "insert if absent" is an anti-join against the
ids already stored on any date followed by an append. A replayed batch finds
its ids stored and appends nothing, so a retried or replayed job converges;
it assumes a single writer per table.

A stream inserts many small batches. It looks ids up in a table of their own
(:mod:`tremor.sources.ids`) instead of reading all that are stored, and records what
it is about to insert, so that a batch repeated after an interruption inserts, returns and
counts the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.config import BROADCAST_ROW_LIMIT
from tremor.operators.joins import join_checked
from tremor.operators.quality import apply_defaults, new_events
from tremor.schemas import EVENT_FIELDS, STORE_COLUMNS, STORE_SCHEMA
from tremor.session import ensure_checkpoint_dir
from tremor.sources.files import path_exists, recorded
from tremor.sources.ids import IdTable

# Target rows per appended file (per event_date).
ROWS_PER_FILE = 2_000_000


class EventStore:
    """A parquet event table at ``path``, partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def scan(self) -> DataFrame:
        """The stored events; an empty typed frame while the table does not exist."""
        if not self.exists():
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def stored_among(self, batch_ids: DataFrame, small: bool | None = None,
                     row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """Ids of ``batch_ids`` already stored on any date.

        When the batch is small (checked here unless ``small`` is given), its
        ids are broadcast and the stored id column streams past them: the
        table is neither shuffled nor read beyond that one column. A large
        batch falls back to a shuffle join.
        """
        if small is None:
            small = batch_ids.limit(row_limit + 1).count() <= row_limit
        stored = self.scan().select("event_id")
        if small:
            return stored.join(F.broadcast(batch_ids), "event_id", "left_semi")
        return stored.join(batch_ids, "event_id", "left_semi")

    def insert_if_absent(self, rows: DataFrame, ingested_at: datetime | None = None,
                         row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """Append the rows whose event_id is absent; return exactly those rows.

        ``rows`` holds the twelve event fields, one row per event_id (persist
        it when it is expensive: it is read twice). Every row of one call gets
        the same ``ingested_at``. The new rows are checkpointed before the
        append so the returned frame does not change once they are stored.
        An empty result writes nothing.
        """
        ensure_checkpoint_dir(self.spark)
        stamp = ingested_at or datetime.now(timezone.utc)
        rows = rows.select(*EVENT_FIELDS)
        small = rows.limit(row_limit + 1).count() <= row_limit
        new = new_events(rows, self.scan().select("event_id"), small)
        new = apply_defaults(new, stamp).select(*STORE_COLUMNS).checkpoint(eager=True)
        n = new.count()
        if n:
            self.append(new, n)
        ids = IdTable(self.spark, f"{self.path}-ids")
        if ids.exists():  # a stream inserts here too; all of these ids are stored by now
            ids.add(rows, rows.count())
        return new

    def insert_batch(self, rows: DataFrame, record: str, ingested_at: datetime | None = None) -> DataFrame:
        """Insert a stream's batch like :meth:`insert_if_absent`; return the rows that it added.

        ``record`` is a folder of this batch alone, best below the stream's checkpoint. The rows to
        add are written there first. When the batch is repeated, they are taken from there, and those that
        were stored the first time are left out."""
        ids = IdTable(self.spark, f"{self.path}-ids")
        ids.create(self.scan().select("event_id"))

        def absent() -> DataFrame:
            new = ids.absent(rows.select(*EVENT_FIELDS))
            return apply_defaults(new, ingested_at or datetime.now(timezone.utc)).select(*STORE_COLUMNS)

        new, repeated = recorded(self.spark, record, absent)
        missing = new
        if repeated:
            ensure_checkpoint_dir(self.spark)
            # Only the batch's own dates can hold its rows.
            stored = join_checked(self.scan().select("event_date", "event_id"), new.select("event_date", "event_id"),
                                  ["event_date", "event_id"], "left_semi")
            missing = new.join(stored, ["event_date", "event_id"], "left_anti").checkpoint()
        n = missing.count()
        if n:
            self.append(missing, n)
        if repeated or n:
            ids.add(new)
        return new

    def append(self, rows: DataFrame, n_rows: int | None = None) -> None:
        """Append rows partitioned by event_date, sorted by time within each
        file (so time filters skip row groups). A known row count sizes the
        write to about ROWS_PER_FILE rows per file and date, so small batches
        do not leave many small files behind."""
        rows = rows.select(*STORE_COLUMNS)
        if n_rows is not None:
            rows = rows.coalesce(max(1, -(-n_rows // ROWS_PER_FILE)))
        (rows.sortWithinPartitions("event_date", "event_time")
            .write.mode("append").partitionBy("event_date").parquet(self.path))


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table; a missing table reads as empty ("no data yet")."""
    return EventStore(spark, path).scan()


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason) to a quarantine folder."""
    rows.write.mode("append").parquet(path)
