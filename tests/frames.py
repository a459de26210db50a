"""Comparing Spark results with DuckDB results: one connection over a data folder, cells normalised so
that equal values compare equal, and an order-insensitive comparison of rows, columns and types."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from firmlens.sources.tables import SCHEMAS


def duck(base_dir: str):
    """A DuckDB connection with every table of ``base_dir`` registered as a view under its name."""
    import duckdb
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable form of one cell: floats rounded, dates as text, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


# DuckDB result types and the Spark types they stand for.
DUCK_TO_SPARK = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "DATE": "date",
                 "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>"}


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def sql_types(con, sql: str) -> list[str]:
    rel = con.sql(sql)
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]


def assert_same_rows(df, con, sql: str, show: int = 5):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert [t for _, t in df.dtypes] == sql_types(con, sql), f"types differ: {df.dtypes}"
    got = rows_of(df)
    if got != expected:
        extra = [r for r in got if r not in set(expected)][:show]
        missing = [r for r in expected if r not in set(got)][:show]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected;\nonly in Spark: {extra}\n"
                             f"only in SQL: {missing}")
