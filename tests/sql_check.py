"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tx_log", "tx_csv_lines", "profile_imports")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # One thread: a subquery used twice then sums in the same order both times.
    con.execute("SET threads = 1")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts
        except (TypeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, folder: str, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9, ordered=False):
    """Assert the Spark frame and the DuckDB query return the same rows."""
    left = spark_df.toPandas()
    right = duck(folder, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    lr = rows_of(left, cols)
    rr = rows_of(right, cols)
    assert len(lr) == len(rr), f"{len(lr)} rows against {len(rr)}"
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
        lr.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        rr.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for a, b in zip(lr, rr):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
