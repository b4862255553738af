"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("log_records", "export_pages", "legacy_records", "triage_labels")


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, row)) for row in res.fetchall()], cols


def assert_same(df, con, sql):
    """Multiset equality of a Spark frame and a DuckDB query, column names included."""
    srows = spark_rows(df)
    drows, dcols = duck_rows(con, sql)
    assert list(df.columns) == dcols, f"columns differ: {df.columns} vs {dcols}"
    a = normalized_rows(srows, dcols)
    b = normalized_rows(drows, dcols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"
