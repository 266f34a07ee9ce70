"""Order-insensitive comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, float(f"{v:.9g}")))
        elif isinstance(v, bool):
            key.append((3, int(v)))
        elif isinstance(v, int):
            key.append((2, float(v)))
        else:
            key.append((4, str(v)))
    return key


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(left, right, rel: float = 1e-9, abs_tol: float = 1e-9) -> list:
    """Rows that differ between two multisets of tuples, after sorting both."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel, abs_tol) for u, v in zip(x, y)):
            bad.append((x, y))
    return bad
