"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Floats are rounded, JSON text columns
are compared after parsing, timestamps and dates as Python values.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

TABLES = (
    "accounts",
    "account_requests",
    "feed_store",
    "feed_store_later",
    "feed_faults",
    "feed_ranges",
    "feed_responses",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, columns, json_columns=()):
    out = Counter()
    for r in rows:
        out[tuple(_norm(r[i], c in json_columns) for i, c in enumerate(columns))] += 1
    return out


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, tables_dir: str, sql: str, json_columns=()):
    cols, expected = sql_rows(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a = normalise(got, cols, json_columns)
    b = normalise(expected, cols, json_columns)
    missing = b - a
    extra = a - b
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
