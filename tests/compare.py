"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(base: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, base: str, sql: str):
    got, want = rows_of(df), duckdb_rows(base, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")
