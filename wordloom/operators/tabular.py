"""Grouped summaries, filters, joins and preprocessing over a fact table.

A fact table has a key, a (possibly skewed) category and numeric measures.
Every aggregate here is decomposable, so Spark combines partial results
map-side and a hot category never ships its rows to one task. Sums are sums of
doubles, so tiny and huge amounts both count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_rows(df: DataFrame) -> DataFrame:
    """Collapse delivered copies (rows equal in every column) to one.

    For tables whose rows sharing a key are identical copies this equals a
    collapse by key, but it is a hash aggregation over all columns with a
    map-side partial step: copies collapse before the shuffle, with no sort,
    however many copies one key has.
    """
    return df.distinct()


def group_summary(
    df: DataFrame,
    by: str | Sequence[str],
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
    count_as: str | None = "facts",
) -> DataFrame:
    """Per group: optional row count, ``sum_<col>`` and ``avg_<col>`` columns."""
    keys = [by] if isinstance(by, str) else list(by)
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.sum(c).alias(f"sum_{c}") for c in sums]
    aggs += [F.avg(c).alias(f"avg_{c}") for c in means]
    return df.groupBy(*keys).agg(*aggs)


def standardize(df: DataFrame, column: str, key: str) -> DataFrame:
    """Fill nulls of ``column`` with its mean, then z-score it.

    ``key, filled, z`` with the sample standard deviation; ``z`` is null when
    the deviation is null or 0. Mean and deviation are one scalar subquery
    each, evaluated once by Spark; no row moves.
    """
    stats = df.agg(
        F.avg(column).alias("m"),
        F.stddev_samp(column).alias("s"),
    )
    m = stats.select("m").scalar()
    s = stats.select("s").scalar()
    filled = F.coalesce(F.col(column), m)
    z = F.when(s.isNotNull() & (s != 0), (filled - m) / s)
    return df.select(key, filled.alias("filled"), z.alias("z"))
