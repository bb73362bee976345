"""Comparing a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        # Instants are compared as UTC wall time, the session time zone of the tests.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str], unique_key: bool = True) -> int:
    """Assert the Spark frame and the SQL result hold the same rows; returns the row count.

    Rows are matched after sorting by ``key`` and then by the whole row.
    """
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((r[i] is None, str(r[i])) for i in idx) + (str(r),)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    keys_got = [tuple(r[i] for i in idx) for r in got]
    if unique_key:
        assert len(set(keys_got)) == len(keys_got), "duplicate keys in the Spark result"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
    return len(got)
