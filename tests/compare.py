"""Comparing query results as multisets of rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def same_rows(a: pd.DataFrame, b: pd.DataFrame, digits: int = 6, ordered: bool = False) -> tuple[bool, str]:
    """True when both frames hold the same rows (as multisets unless ``ordered``)."""
    if list(a.columns) != list(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows_of(a, digits), rows_of(b, digits)
    if not ordered:
        ra, rb = sorted(ra, key=_key), sorted(rb, key=_key)
    if len(ra) != len(rb):
        return False, f"row counts differ: {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""
