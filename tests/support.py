"""Helpers comparing Spark results with plain SQL (DuckDB) over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("reading_lines", "readings", "csv_lines", "series_points", "mean_partials")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rtol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=rtol)
    return a == b


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, expected: pd.DataFrame, columns=None, rtol: float = 1e-9, sort_by=None):
    """Compare a Spark DataFrame with an expected pandas frame as multisets of rows."""
    columns = list(columns or expected.columns)
    got = spark_df.select(*columns).toPandas()
    g = rows(got, columns)
    e = rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if sort_by is not None:
        ix = [columns.index(c) for c in sort_by]
        g.sort(key=lambda r: _key([r[i] for i in ix]))
        e.sort(key=lambda r: _key([r[i] for i in ix]))
    else:
        g.sort(key=_key)
        e.sort(key=_key)
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rtol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
