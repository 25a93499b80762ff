"""Row comparison with tolerance for floating-point sums."""

from __future__ import annotations

import collections
import math


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def as_dicts(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [r.asDict(recursive=True) if hasattr(r, "asDict") else dict(r) for r in rows]


def assert_keyed_equal(actual, expected, key, columns=None):
    """Rows match one to one by ``key``; floats compared with a tolerance."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    keyf = (lambda r: tuple(r[k] for k in key))
    a = {keyf(r): r for r in actual}
    e = {keyf(r): r for r in expected}
    assert len(a) == len(actual), "duplicate keys in actual rows"
    assert len(e) == len(expected), "duplicate keys in expected rows"
    assert set(a) == set(e), f"keys differ: missing {sorted(set(e) - set(a), key=str)[:5]}, extra {sorted(set(a) - set(e), key=str)[:5]}"
    cols = columns or list(expected[0].keys()) if expected else []
    for k in e:
        for c in cols:
            assert _close(a[k][c], e[k][c]), f"{k} {c}: {a[k][c]!r} != {e[k][c]!r}"


def assert_multiset_equal(actual_rows, expected_rows):
    """Exact multiset equality of tuples."""
    a, e = collections.Counter(actual_rows), collections.Counter(expected_rows)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]}, extra {list(extra.items())[:3]}"
