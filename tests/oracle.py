"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["listen_log", "song_catalogue", "log_lines", "song_files", "log_jsonpaths"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_key(x)) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, source_dir: str, sql: str, columns=None):
    """Spark rows equal DuckDB rows as multisets (floats to 9 significant digits)."""
    got_df = spark_df.select(*columns) if columns else spark_df
    got = normalized([tuple(r) for r in got_df.collect()])
    res = duck(source_dir).sql(sql)
    names = res.columns
    want_rows = res.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        want_rows = [tuple(r[i] for i in idx) for r in want_rows]
    want = normalized(want_rows)
    assert list(got_df.columns) == (columns or names), (got_df.columns, names)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert _same(a, b), f"{a} != {b}"
