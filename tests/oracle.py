"""Compare a job's Spark result with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tick_feed", "price_book", "tick_returns", "backtest_runs", "batch_metrics", "progress_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        if float(v).is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_canon(None if (not isinstance(x, (list, tuple, np.ndarray, bytes, bytearray)) and pd.isna(x)) else x) for x in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> tuple[bool, str]:
    """True when both results hold the same rows (as a multiset, floats to 9 significant digits)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = want[cols]
    a, b = sorted(_rows(got), key=_sort_key), sorted(_rows(want), key=_sort_key)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb][:limit], [r for r in b if r not in sa][:limit]
    return False, f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
