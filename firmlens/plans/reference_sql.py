"""Reference SQL for some jobs, written for DuckDB over the raw tables registered as views under their
names. Tests compare each job's result with its SQL. Files live in ``sql/`` beside this module, one per job."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
