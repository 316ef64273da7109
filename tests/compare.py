"""Multiset comparison of Spark rows with oracle rows, numbers compared numerically."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("n", None if math.isnan(f) else round(f, 6))
    if isinstance(v, str):
        try:
            f = float(v)
            if not math.isnan(f) and not math.isinf(f):
                return ("n", round(f, 6))
        except ValueError:
            pass
        return ("s", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("o", v)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = Counter(tuple(norm(v) for v in r) for r in actual)
    e = Counter(tuple(norm(v) for v in r) for r in expected)
    if a != e:
        extra = list((a - e).elements())[:5]
        lost = list((e - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
                             f"unexpected: {extra}\nmissing: {lost}")
