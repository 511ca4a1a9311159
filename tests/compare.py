"""Comparison of a Spark result with a DuckDB result, row for row, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["users", "movies", "watched_movies", "ratings", "user_signups", "watch_events",
          "rating_events", "model_runs", "user_factors", "movie_factors"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):+.6e}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_result, tol: float = 1e-9, key: list[str] | None = None):
    cols, rows = duck_result
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rows]
    assert len(got) == len(want), (len(got), len(want))
    if key:
        idx = [cols.index(k) for k in key]
        kf = lambda r: _sort_key([r[i] for i in idx])
    else:
        kf = _sort_key
    got.sort(key=kf)
    want.sort(key=kf)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
