"""Order-insensitive comparison of a Spark result with rows from an expected-result query."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

REL = 1e-9
ABS = 1e-6


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, _dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0 and v.tzinfo is None:
        return v.date()
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (int, Decimal)):
            out.append((1, f"{Decimal(v):030.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        if isinstance(a, float) and math.isnan(a):
            return b is None
        if isinstance(b, float) and math.isnan(b):
            return a is None
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(spark_df, ref_rows, ref_columns, key=None):
    """Same columns in the same order, and the same multiset of rows (doubles within a tolerance)."""
    assert list(spark_df.columns) == list(ref_columns), (spark_df.columns, ref_columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key is not None:
        idx = [list(ref_columns).index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"\nspark: {g}\nref:   {w}"
