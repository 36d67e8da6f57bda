"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("products", "live_events", "event_messages", "revenue_forecasts")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", v)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] == "n" and b[0] == "n":
        if a[1] == "nan" or b[1] == "nan":
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else str(v)) for k, v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    """Spark rows equal DuckDB rows as multisets, columns by position, floats approximately."""
    names, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (i, a, b)
