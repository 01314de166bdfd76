"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["zone_coefficients", "monthly_factors", "restriction_levels", "weather_obs", "demand_obs",
          "prior_forecasts", "tuning_trials", "scenario_lines", "chunk_outputs"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, sql: str, root: str, keys=None, tol: float = 1e-6) -> tuple[bool, str]:
    """True when both sides have the same rows (matched on ``keys``, or as sorted multisets)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, root)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return False, f"columns missing in SQL result: {missing}"
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    lrows, rrows = rows_of(left, cols), rows_of(right, cols)
    if keys:
        idx = [cols.index(k) for k in keys]
        keyf = lambda r: tuple(str(r[i]) for i in idx)
    else:
        keyf = lambda r: tuple(str(x) if not isinstance(x, float) else f"{x:.6g}" for x in r)
    lrows.sort(key=keyf)
    rrows.sort(key=keyf)
    for a, b in zip(lrows, rrows):
        if keys and keyf(a) != keyf(b):
            return False, f"key mismatch: {a} vs {b}"
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return False, f"value mismatch: {a} vs {b}"
    return True, f"{len(lrows)} rows match"
