"""Fact-table jobs: filters, grouped summaries, joins, user functions, scaling.

The fact table ``category_facts`` holds ``fact_id, category, amount,
quantity, recorded_at``; rows sharing ``fact_id`` are delivered copies and
count once. ``category`` is skewed, so every per-category result is built
from partial aggregates (or salted sub-groups for user aggregates).
"""

from __future__ import annotations

import operator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import custom, tabular
from wordloom.operators.joins import broadcast_if_small
from wordloom.sources.tables import read_table

AMOUNT_THRESHOLD = 1000.0


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with delivered copies collapsed to one per ``fact_id``."""
    return tabular.unique_rows(read_table(spark, tables_dir, "category_facts"))


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose amount is strictly above the threshold.

    Copies of a fact are identical, so the filter runs before the collapse
    and reaches the Parquet scan as a pushed filter.
    """
    raw = read_table(spark, tables_dir, "category_facts")
    above = raw.where(F.col("amount") > AMOUNT_THRESHOLD)
    return tabular.unique_rows(above).select(
        "fact_id", "category", "amount", "quantity", "recorded_at"
    )


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: facts, sum of amount, mean of quantity."""
    return tabular.group_summary(
        facts(spark, tables_dir), "category", sums=["amount"], means=["quantity"]
    ).select("category", "facts", "sum_amount", "avg_quantity")


def group_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories whose mean amount exceeds the threshold, by total quantity."""
    per = facts(spark, tables_dir).groupBy("category").agg(
        F.avg("amount").alias("avg_amount"),
        F.sum("quantity").alias("sum_quantity"),
    )
    return per.where(F.col("avg_amount") > AMOUNT_THRESHOLD).orderBy(
        F.desc_nulls_last("sum_quantity"), F.asc("category")
    )


def join_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to the category dimension, summarised per family.

    The dimension is broadcast only after checking it is small; the skewed
    fact side then never shuffles for the join.
    """
    dim = read_table(spark, tables_dir, "category_dim").select("category", "family")
    joined = facts(spark, tables_dir).join(broadcast_if_small(dim), "category", "inner")
    return tabular.group_summary(joined, "family", sums=["amount"], means=["quantity"]).select(
        "family", "facts", "sum_amount", "avg_quantity"
    )


def _double(amount: pd.Series) -> pd.Series:
    return amount * 2.0


def scalar_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A typed user scalar function (double the amount) on every fact."""
    f = facts(spark, tables_dir)
    return f.select("fact_id", custom.map_column(f, "amount", _double, "double").alias("result"))


def custom_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts above the threshold mapped through user code to ``(id, result)``."""

    def to_result(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["fact_id"], "result": batch["amount"] * 2.0})

    kept = threshold_filter(spark, tables_dir).select("fact_id", "amount")
    return custom.map_rows(kept, to_result, "id bigint, result double")


def _total(values: pd.Series) -> float:
    return float(values.sum())


def grouped_udaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User aggregate per category: the sum of amounts (0.0 when none)."""
    f = facts(spark, tables_dir).select("category", "amount")
    return custom.aggregate_groups(f, "category", "amount", _total, merge=operator.add)


def _fold_add(state: tuple, rows: pd.DataFrame) -> tuple:
    n, total, top = state
    q = rows["quantity"]
    best = q.max()
    return (n + len(q), total + float(q.sum()), best if top is None else max(top, best))


def _fold_merge(a: tuple, b: tuple) -> tuple:
    tops = [t for t in (a[2], b[2]) if t is not None]
    return (a[0] + b[0], a[1] + b[1], max(tops) if tops else None)


def keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map facts to (category, quantity), keep positive quantities, fold per key."""
    pairs = facts(spark, tables_dir).select("category", "quantity")
    positive = custom.filter_rows(pairs, "quantity", lambda q: q > 0)
    folded = custom.fold_by_key(
        positive,
        "category",
        ["quantity"],
        (0, 0.0, None),
        _fold_add,
        _fold_merge,
        "n bigint, total double, max_quantity double",
    )
    return folded.select("category", "n", "total", "max_quantity")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts with nulls filled by the mean, as z-scores."""
    return tabular.standardize(facts(spark, tables_dir), "amount", "fact_id")


_FACTS = "facts AS (SELECT DISTINCT * FROM category_facts)"


def _sum_sql(x: str) -> str:
    """Order-independent sum, as the jobs compute it."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def _avg_sql(x: str) -> str:
    return f"{_sum_sql(x)} / count({x})"


THRESHOLD_FILTER_SQL = f"""WITH {_FACTS}
SELECT fact_id, category, amount, quantity, recorded_at FROM facts WHERE amount > 1000"""

GROUP_SUMMARY_SQL = f"""WITH {_FACTS}
SELECT category, count(*) AS facts, {_sum_sql('amount')} AS sum_amount,
       {_avg_sql('quantity')} AS avg_quantity
FROM facts GROUP BY category"""

GROUP_HAVING_SQL = f"""WITH {_FACTS}
SELECT category, {_avg_sql('amount')} AS avg_amount, {_sum_sql('quantity')} AS sum_quantity
FROM facts GROUP BY category HAVING {_avg_sql('amount')} > 1000"""

JOIN_SUMMARY_SQL = f"""WITH {_FACTS}
SELECT d.family, count(*) AS facts, {_sum_sql('f.amount')} AS sum_amount,
       {_avg_sql('f.quantity')} AS avg_quantity
FROM facts f JOIN category_dim d ON f.category = d.category GROUP BY d.family"""

SCALAR_UDF_SQL = f"""WITH {_FACTS} SELECT fact_id, 2 * amount AS result FROM facts"""

CUSTOM_MAP_SQL = f"""WITH {_FACTS}
SELECT fact_id AS id, 2 * amount AS result FROM facts WHERE amount > 1000"""

GROUPED_UDAF_SQL = f"""WITH {_FACTS}
SELECT category, coalesce(sum(amount), 0.0) AS result FROM facts GROUP BY category"""

KEYED_FOLD_SQL = f"""WITH {_FACTS}
SELECT category, count(*) AS n, sum(quantity) AS total, max(quantity) AS max_quantity
FROM facts WHERE quantity > 0 GROUP BY category"""

STANDARDIZE_SQL = f"""WITH {_FACTS},
s AS (SELECT {_avg_sql('amount')} AS m, stddev_samp(amount) AS s FROM facts)
SELECT fact_id, coalesce(amount, m) AS filled,
       CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (coalesce(amount, m) - m) / s END AS z
FROM facts, s"""


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "custom_map",
    "group_having",
    "group_summary",
    "grouped_udaf",
    "join_summary",
    "keyed_fold",
    "scalar_udf",
    "standardize",
    "threshold_filter",
)
