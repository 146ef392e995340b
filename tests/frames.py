"""Order- and type-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 7) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0):
        return tuple(_cell(x) for x in list(v))
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def canonical_rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of comparable values, sorted; NaN and NULL compare equal."""
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    return list(a.columns) == list(b.columns) and canonical_rows(a) == canonical_rows(b)
