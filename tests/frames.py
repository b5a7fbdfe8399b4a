"""Comparison of result tables as multisets of rows, with a tolerance on floating columns."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _is_float(x) -> bool:
    return isinstance(x, float)


def _close(a, b, rtol: float, atol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if _is_float(v) else str(v)) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12) -> None:
    """Equal as multisets of rows (columns matched by name), floats within tolerance."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    lrows = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=_sort_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right.itertuples(index=False)), key=_sort_key)
    for a, b in zip(lrows, rrows):
        assert _close(a, b, rtol, atol), f"rows differ:\n{a}\n{b}"
