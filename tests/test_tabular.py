"""Run comparison rules, user-code operators on small tables, and preprocessing."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wordloom.operators import custom, runs, tabular

# Timings made up for the test:
# (baseline, candidate, speedup, improvement_pct, faster, band, recommended)
RULES = [
    (4, 2, 2.0, 50.0, "candidate", "significant", "candidate"),
    (3, 2, 1.5, 33.333333, "candidate", "slight", "candidate"),
    (6, 5, 1.2, 16.666667, "candidate", "slight", "baseline"),
    (11, 10, 1.1, 9.090909, "candidate", "similar", "baseline"),
    (2, 2, 1.0, 0.0, "baseline", "similar", "baseline"),
    (1, 4, 0.25, -300.0, "baseline", "similar", "baseline"),
    (2, 0, 0.0, 100.0, "candidate", "similar", "baseline"),
    (0, 2, 0.0, 0.0, "baseline", "similar", "baseline"),
]


def test_comparison_rules(spark):
    rows = []
    for i, (b, c, *_) in enumerate(RULES):
        rows.append((2 * i, i, f"w{i}", " RDD ", float(b), None))
        rows.append((2 * i + 1, i, f"w{i}", "DataFrame", float(c), None))
    rows.append((2 * len(RULES), 99, "w0", "sql", 1.0, None))
    log = spark.createDataFrame(
        rows + rows[:2],
        "timing_id bigint, run_id bigint, workload string, variant string, "
        "seconds double, distinct_words bigint",
    )
    got = {r.workload: r for r in runs.compare_variants(log).collect()}
    for i, (b, c, s, pct, faster, band, rec) in enumerate(RULES):
        r = got[f"w{i}"]
        assert r.baseline_seconds == b and r.candidate_seconds == c
        assert r.speedup == pytest.approx(s)
        assert r.improvement_pct == pytest.approx(pct, abs=1e-6)
        assert (r.faster, r.band, r.recommended) == (faster, band, rec)
        assert r.difference == abs(b - c)


def test_fold_by_key_with_null_keys_and_many_partitions(spark):
    # Rows made up for the test, with a null key.
    rows = [("a", 1.0), ("a", 3.0), (None, 2.0), ("b", 5.0), (None, 7.0)] * 20
    df = spark.createDataFrame(rows, "category string, quantity double").repartition(5)

    def add(state, part):
        n, total, top = state
        q = part["quantity"]
        return (n + len(q), total + float(q.sum()), q.max() if top is None else max(top, q.max()))

    def merge(a, b):
        tops = [t for t in (a[2], b[2]) if t is not None]
        return (a[0] + b[0], a[1] + b[1], max(tops) if tops else None)

    out = custom.fold_by_key(
        df, "category", ["quantity"], (0, 0.0, None), add, merge,
        "n bigint, total double, max_quantity double",
    )
    got = {r.category: (r.n, r.total, r.max_quantity) for r in out.collect()}
    assert got == {"a": (40, 80.0, 3.0), "b": (20, 100.0, 5.0), None: (40, 180.0, 7.0)}


def test_aggregate_groups_handles_a_hot_group(spark):
    df = spark.range(50_000).select(
        F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
        F.col("id").cast("double").alias("v"),
    )
    out = custom.aggregate_groups(df, "k", "v", lambda s: float(s.sum()), merge=lambda a, b: a + b)
    got = {r.k: r.result for r in out.collect()}
    assert got["hot"] + got["cold"] == pytest.approx(sum(range(50_000)))
    assert got["cold"] == pytest.approx(sum(range(0, 50_000, 10)))


def test_aggregate_groups_gives_one_answer_for_any_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("k"), F.col("id").cast("double").alias("v"))
    for partitions in (1, 7, 40):
        out = custom.aggregate_groups(df.repartition(partitions), "k", "v", lambda s: float(s.max()), merge=max)
        assert {r.k: r.result for r in out.collect()} == {0: 2997.0, 1: 2998.0, 2: 2999.0}


def test_filter_rows_treats_null_as_false(spark):
    df = spark.createDataFrame([(1.0,), (None,), (-1.0,)], "q double")
    kept = custom.filter_rows(df, "q", lambda s: s > 0).collect()
    assert [r.q for r in kept] == [1.0]


def test_map_rows_returns_declared_table(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None)], "fact_id bigint, amount double")
    out = custom.map_rows(
        df,
        lambda b: pd.DataFrame({"id": b["fact_id"], "result": b["amount"] * 2}),
        "id bigint, result double",
    )
    got = sorted((r.id, r.result) for r in out.collect())
    assert got[0] == (1, 4.0) and got[1][0] == 2 and got[1][1] is None


def test_standardize_fills_and_scales(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, None)], "fact_id bigint, amount double")
    got = {r.fact_id: (r.filled, r.z) for r in tabular.standardize(df, "amount", "fact_id").collect()}
    s = 2 ** 0.5
    assert got[3] == (2.0, 0.0)
    assert got[1][1] == pytest.approx(-1 / s) and got[2][1] == pytest.approx(1 / s)


def test_standardize_without_spread_gives_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "fact_id bigint, amount double")
    assert [r.z for r in tabular.standardize(df, "amount", "fact_id").collect()] == [None, None]
