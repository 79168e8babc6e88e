"""DuckDB statements that state what a job returns, used to test the Spark
jobs: each file reads the monitoring tables registered as views under their
table names and computes the job's result with the job's default settings."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
