"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(data_dir):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{data_dir}/{file}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key=None, tol: float = 1e-6, ordered: bool = False):
    """Assert equal rows (as multisets, or in order) with a relative float tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    cols = list(got.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in want.columns], (cols, list(want.columns))
    want.columns = cols
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key is not None:
        idx = [cols.index(k) for k in key]
        sk = lambda r: tuple(_key([r[i] for i in idx]))
    else:
        sk = _key
    if not ordered:
        g, w = sorted(g, key=sk), sorted(w, key=sk)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(g)
