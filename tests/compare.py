"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["feed_snapshots", "quake_messages", "quake_events", "monitor_views"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(tz=None).replace(tzinfo=None) if False else v.replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    return ("v", v)


def _key(row):
    return tuple((0,) if v is None else (1, _norm(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-9)
    if na[0] == "f" or nb[0] == "f":
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return na == nb


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the statement's rows (as multisets, same columns)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), (a, e)
    return len(actual)
