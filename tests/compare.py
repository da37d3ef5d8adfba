"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and v[:1] == "{":
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(actual, expected):
    """Compare two row multisets after normalising values; returns a diff description or ''."""
    a = sorted((tuple(norm(x) for x in r) for r in actual), key=repr)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    if a == e:
        return ""
    sa, se = set(a), set(e)
    return f"{len(a)} rows vs {len(e)} expected; only actual: {sorted(sa - se, key=repr)[:3]}; only expected: {sorted(se - sa, key=repr)[:3]}"
