"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["page_views", "visitor_profiles", "account_links", "guide_entries", "topic_messages",
          "landing_lines", "record_schemas"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, digits=6):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(getattr(r, c) if False else r[i], digits) for i, c in enumerate(df.columns)))
    return sorted(out, key=_key)


def rows_of_duck(con, sql, digits=6):
    res = con.execute(sql)
    return sorted((tuple(_norm(v, digits) for v in row) for row in res.fetchall()), key=_key)


def assert_same(df, tables_dir, sql, digits=6):
    con = duck(tables_dir)
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
