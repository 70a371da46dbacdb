"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import TABLES


def duckdb_rows(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date):
        return b.date() == a
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None and b is not None:
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    """The Spark frame and the SQL result hold the same multiset of rows (floats within tol)."""
    names, expected = duckdb_rows(data_dir, sql)
    actual = [tuple(r) for r in spark_df.select(*names).collect()]
    expected = [tuple(list(x) if isinstance(x, list) else x for x in r) for r in expected]
    actual = [tuple(list(x) if isinstance(x, list) else x for x in r) for r in actual]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, tol) for x, y in zip(a, e)), f"row differs:\n spark  {a}\n duckdb {e}"
