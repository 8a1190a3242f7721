"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((3, 0))
        elif isinstance(v, (int, float)):
            out.append((0, float(v)))
        elif isinstance(v, dt.datetime):
            out.append((2, v.timestamp()))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-6, abs_: float = 1e-6,
                sort_cols: list[str] | None = None) -> int:
    """Assert the Spark frame equals the SQL result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if sort_cols:
        got = got.sort_values(sort_cols, kind="stable", na_position="last")
        want = want.sort_values(sort_cols, kind="stable", na_position="last")
        g_rows, w_rows = _rows(got), _rows(want)
    else:
        g_rows = sorted(_rows(got), key=_key)
        w_rows = sorted(_rows(want), key=_key)
    for i, (g, w) in enumerate(zip(g_rows, w_rows)):
        ok = all(_close(a, b, rel, abs_) for a, b in zip(g, w))
        assert ok, f"row {i} differs:\n spark  {g}\n duckdb {w}"
    return len(g_rows)
