"""Helpers shared by the tests: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["event_messages", "products", "upload_files", "stored_events", "delivery_log",
               "metric_samples", "group_offsets", "replica_samples"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return float(f"{float(value):.{digits}g}") if abs(value) > 2**53 else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _canon(rows, digits):
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.5g}") if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(frame, columns):
    return [tuple(row[c] for c in columns) for row in frame.collect()]


def sql_rows(con, sql):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def assert_same_rows(frame, con, sql, digits: int = 12):
    """The Spark frame and the SQL result hold the same multiset of rows
    (floats equal to a relative 1e-9)."""
    names, expected = sql_rows(con, sql)
    assert sorted(frame.columns) == sorted(names), (frame.columns, names)
    actual = sorted(_canon(spark_rows(frame, names), digits), key=_sort_key)
    wanted = sorted(_canon(expected, digits), key=_sort_key)
    assert len(actual) == len(wanted), f"{len(actual)} spark rows vs {len(wanted)} sql rows"
    bad = [(a, b) for a, b in zip(actual, wanted) if not _close(a, b)]
    if bad:
        left, right = Counter(actual), Counter(wanted)
        raise AssertionError(
            f"{len(bad)} differing rows; only in spark: {list((left - right).elements())[:5]}; "
            f"only in sql: {list((right - left).elements())[:5]}")
