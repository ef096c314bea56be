"""Order-insensitive comparison of result tables from two engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("ts", pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "item"):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return str(v)
        return round(f, 6)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")]
    return sorted(out, key=repr)


def diff(left: pd.DataFrame, right: pd.DataFrame, limit: int = 10) -> str | None:
    """None when the tables hold the same rows (any order); else a short report."""
    cols = list(left.columns)
    if list(right.columns) != cols:
        return f"columns differ: {cols} vs {list(right.columns)}"
    a, b = rows(left, cols), rows(right, cols)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows\nonly left: {only_a}\nonly right: {only_b}"
