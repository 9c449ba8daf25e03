"""Helpers that compare a Spark result with DuckDB SQL or with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from thetadesk.sources.tables import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    vals = tuple(v for v in row if isinstance(v, float))
    return key, vals


def _close(x, y):
    return len(x) == len(y) and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(x, y))


def diff(a, b):
    """Rows of ``a`` not in ``b`` and of ``b`` not in ``a``; floats compare with a tolerance
    within rows whose other values are equal."""
    ca, cb = Counter(a), Counter(b)
    only_a, only_b = list((ca - cb).elements()), list((cb - ca).elements())
    by_key = {}
    for r in only_b:
        by_key.setdefault(_split(r)[0], []).append(r)
    left = []
    for r in only_a:
        k, vals = _split(r)
        cands = by_key.get(k, [])
        hit = next((c for c in cands if _close(vals, _split(c)[1])), None)
        if hit is None:
            left.append(r)
        else:
            cands.remove(hit)
    right = [r for rs in by_key.values() for r in rs]
    return left, right


def assert_same(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = spark_rows(spark_df, cols)
    want = sql_rows(con, sql, cols)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"extra={extra[:5]} missing={missing[:5]} (got {len(got)}, want {len(want)})"
