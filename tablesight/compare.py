"""Comparing a Spark result with a reference result (pandas) as multisets of rows.

Floats are compared after rounding to a number of significant digits, timestamps as UTC
instants, lists element-wise; row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            # pandas stands NaN for a missing value in numeric columns
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bool, int, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame, digits: int = 9) -> str | None:
    """None when equal; else a short description of the first differences."""
    cols = list(spark_rows.columns)
    if list(ref_rows.columns) != cols:
        return f"columns differ: {cols} vs {list(ref_rows.columns)}"
    a, b = rows_of(spark_rows, cols, digits), rows_of(ref_rows, cols, digits)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in reference: {only_b}"
