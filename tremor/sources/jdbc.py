"""The event table in a relational database, keyed on event_id.

Each batch is written to its own staging table with Spark's JDBC writer (in
parallel, from the executors); one transaction then adds the staged rows whose
id is absent and drops the staging table. A failed transaction rolls back and
the batch can be replayed: ids added by an earlier attempt are skipped. Only
SQL text passes through the Spark driver, never rows. Statements use the
PostgreSQL dialect (``ON CONFLICT DO NOTHING``); the database's driver jar
must be on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tremor.schemas import EVENT_FIELDS, REQUIRED_FIELDS, STORE_SCHEMA

SQL_TYPES = {"string": "VARCHAR", "double": "DOUBLE PRECISION", "int": "INTEGER", "boolean": "BOOLEAN",
             "timestamp": "TIMESTAMPTZ"}
DEFAULTS = {"tsunami": "FALSE", "ingested_at": "NOW()"}


def create_statement(table: str, key: str = "event_id") -> str:
    """Create the event table if it is missing, with the columns and rules of the stored one."""
    def column(name: str, kind: str) -> str:
        rule = " PRIMARY KEY" if name == key else " NOT NULL" if name in REQUIRED_FIELDS else ""
        return f"{name} {SQL_TYPES[kind]}{rule}" + (f" DEFAULT {DEFAULTS[name]}" if name in DEFAULTS else "")

    columns = [column(f.name, f.dataType.simpleString()) for f in STORE_SCHEMA if f.name != "event_date"]
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)})"


def staging_name(table: str, batch_id: int) -> str:
    """A staging table unique to one attempt, so the attempt drops only what it created."""
    return f"{table}_staging_{int(batch_id)}_{uuid.uuid4().hex[:12]}"


def new_rows_query(table: str, staging: str) -> str:
    """Staged rows whose id the table does not hold yet."""
    cols = ", ".join(f"s.{c}" for c in EVENT_FIELDS)
    return (f"SELECT {cols} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.event_id = s.event_id)")


def insert_statement(table: str, staging: str) -> str:
    """Add staged rows, ignoring ids the table holds; ingested_at takes its default."""
    cols = ", ".join(EVENT_FIELDS)
    return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT (event_id) DO NOTHING")


class JdbcEventStore:
    """The event table at ``url``/``table``; ``properties`` carries user, password, driver."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str]):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties)

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _execute(self, *statements: str) -> None:
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def create(self) -> None:
        self._execute(create_statement(self.table))

    def scan(self, partitions: int = 16) -> DataFrame:
        """The table, read in ``partitions`` parallel slices of event_time."""
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT min(event_time) lo, max(event_time) hi FROM {self.table}) b",
            properties=self.properties).first()
        if bounds is None or bounds["lo"] is None:
            return self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        return self.spark.read.jdbc(
            self.url, self.table, column="event_time", lowerBound=str(bounds["lo"]),
            upperBound=str(bounds["hi"]), numPartitions=partitions, properties=self.properties)

    def insert_if_absent(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stage ``rows`` (one per event_id), add the absent ones in one
        transaction, and return the rows that were added (checkpointed)."""
        staging = staging_name(self.table, batch_id)
        rows.select(*EVENT_FIELDS).write.jdbc(self.url, staging, mode="errorifexists", properties=self.properties)
        added = self.spark.read.jdbc(self.url, f"({new_rows_query(self.table, staging)}) n",
                                     properties=self.properties).checkpoint(eager=True)
        self._execute(insert_statement(self.table, staging), f"DROP TABLE {staging}")
        return added
