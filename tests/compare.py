"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["indicator_obs", "indicator_updates", "location_lookup", "indicator_catalog"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_cell(v):
    if isinstance(v, str):
        return v
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple, digits: int = 6):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, digits)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return str(a)[:10] == str(b)[:10] if not isinstance(a, dt.datetime) else a == b
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-7,
                     max_report: int = 5) -> None:
    """Rows equal as multisets, floats within tolerance."""
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    assert len(spark_df) == len(ref_df), f"row counts differ: spark {len(spark_df)} reference {len(ref_df)}"
    a, b = Counter(_rows(spark_df)), Counter(_rows(ref_df))
    # Only rows without an exact partner need the tolerance.
    a, b = (sorted(rest.elements(), key=_sort_key) for rest in (a - b, b - a))
    bad = [(ra, rb) for ra, rb in zip(a, b) if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
