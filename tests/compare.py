"""Result comparison between Spark DataFrames and DuckDB queries."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["order_fact", "order_extract", "order_feed", "extract_files", "dashboard_views"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float, Decimal)) else f"{v:024.6f}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    """Whether two values are equal; only doubles may differ a little, money and counts may not."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(actual, expected, ordered=False, rel=1e-9):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i} width differs: {a} vs {e}"
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row {i} differs:\n  spark {a}\n  duck  {e}"


def check_against_sql(df, data_dir, sql, ordered=False, rel=1e-9):
    con = duck(data_dir)
    assert_same(spark_rows(df), duck_rows(con, sql), ordered=ordered, rel=rel)
