"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def _exact(v):
    return float(v) if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool) else v


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Same rows (as a multiset unless ``ordered``); numbers compared with a small tolerance."""
    a = [tuple(_exact(v) for v in r) for r in actual]
    e = [tuple(_exact(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=lambda r: _key(normalise([r])[0])), sorted(e, key=lambda r: _key(normalise([r])[0]))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), f"row {i}: {x} != {y}"
