"""Row-set comparison with float tolerance, shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

REL = 1e-9
ABS = 1e-9


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.10e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def values_equal(a, b, rel=REL, abs_=ABS) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, columns, rel=REL, abs_=ABS, context=""):
    """``actual`` and ``expected`` are iterables of row tuples in ``columns`` order."""
    a = sorted((tuple(canon(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(canon(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for name, x, y in zip(columns, ra, re_):
            assert values_equal(x, y, rel, abs_), f"{context}: column {name}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"
