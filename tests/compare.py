"""Row-set comparison of a Spark DataFrame with DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v, digits):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, digits):.{digits + 4}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in tuple(row)) for row in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    """Same multiset of rows (floats rounded to ``digits``), with a short diff."""
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:10]
        missing = list((want - got).items())[:10]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
