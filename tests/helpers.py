"""Helpers shared by the tests: sessions, DuckDB views and frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "csv_extract", "live_lines", "what_if_profiles", "campaign_scenarios"]


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    """Run DuckDB ``sql`` with the folder's Parquet tables registered as views."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bytes):
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__ in ("int", "float")), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with a relative tolerance on numbers."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(rows_of(left), key=lambda r: repr(_key(r)))
    b = sorted(rows_of(right), key=lambda r: repr(_key(r)))
    for x, y in zip(a, b):
        if not close(x, y, rel):
            return False, f"first difference: {x} vs {y}"
    return True, "ok"
