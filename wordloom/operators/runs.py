"""Benchmark run logs: per-variant summaries and baseline/candidate comparison.

A run log has one row per timed variant of a run: ``run_id, workload,
variant, seconds, distinct_words``. Variants are compared after trimming and
lower-casing; rows with null seconds count as rows but not as timings.

Comparison rules for a baseline time ``b`` and a candidate time ``c``:

* ``speedup`` = b / c, or 0 unless c > 0;
* ``improvement_pct`` = (b - c) / b * 100, or 0 unless b > 0;
* ``faster`` is the candidate only if c < b; ``difference`` = |b - c|;
* ``band``: significant above a speedup of 1.5, slight above 1.1, else similar;
* ``recommended``: the candidate only above a speedup of 1.2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNIFICANT_SPEEDUP = 1.5
SLIGHT_SPEEDUP = 1.1
RECOMMEND_SPEEDUP = 1.2


def clean_runs(log: DataFrame) -> DataFrame:
    """Collapse copies of a timing row (identical rows) and normalise the variant name."""
    return log.distinct().withColumn(
        "variant", F.lower(F.trim(F.col("variant")))
    )


def speedup(b: Column, c: Column) -> Column:
    return F.when(c > 0, b / c).otherwise(F.lit(0.0))


def improvement_pct(b: Column, c: Column) -> Column:
    return F.when(b > 0, (b - c) / b * 100.0).otherwise(F.lit(0.0))


def band(s: Column) -> Column:
    return (
        F.when(s > SIGNIFICANT_SPEEDUP, "significant")
        .when(s > SLIGHT_SPEEDUP, "slight")
        .otherwise("similar")
    )


def compare_variants(
    log: DataFrame,
    group: str = "workload",
    baseline: str = "rdd",
    candidate: str = "dataframe",
) -> DataFrame:
    """Per group: mean baseline and candidate seconds and the comparison rules.

    Groups lacking timings of either variant are left out.
    """
    runs = clean_runs(log)
    means = runs.groupBy(group).agg(
        F.avg(F.when(F.col("variant") == baseline, F.col("seconds"))).alias("baseline_seconds"),
        F.avg(F.when(F.col("variant") == candidate, F.col("seconds"))).alias("candidate_seconds"),
    )
    both = means.where(
        F.col("baseline_seconds").isNotNull() & F.col("candidate_seconds").isNotNull()
    )
    b, c = F.col("baseline_seconds"), F.col("candidate_seconds")
    s = speedup(b, c)
    return both.select(
        group,
        "baseline_seconds",
        "candidate_seconds",
        s.alias("speedup"),
        improvement_pct(b, c).alias("improvement_pct"),
        F.when(c < b, "candidate").otherwise("baseline").alias("faster"),
        F.abs(b - c).alias("difference"),
        band(s).alias("band"),
        F.when(s > RECOMMEND_SPEEDUP, "candidate").otherwise("baseline").alias("recommended"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Per (workload, variant): rows, timed rows, runs, mean/min/max seconds."""
    return clean_runs(log).groupBy("workload", "variant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("seconds").alias("timed"),
        F.count_distinct("run_id").alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def daily_trend(log: DataFrame) -> DataFrame:
    """Mean seconds per workload, variant and day, with the change from the last day that has timings.

    Timings without seconds are left out. A positive ``change`` means slower.
    """
    days = clean_runs(log).where(F.col("seconds").isNotNull()).groupBy(
        "workload", "variant", F.to_date("started_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("timed"), F.avg("seconds").alias("mean_seconds"))
    in_order = Window.partitionBy("workload", "variant").orderBy("day")
    return days.withColumn("previous_day", F.lag("day").over(in_order)).withColumn(
        "change", F.col("mean_seconds") - F.lag("mean_seconds").over(in_order)
    )


def run_records(log: DataFrame) -> DataFrame:
    """The nested run record per run having rdd and dataframe timings.

    ``run_id, workload, rdd{execution_time, word_count},
    dataframe{execution_time, word_count}, comparison{speedup,
    improvement_percentage, faster_approach, time_difference}``.
    """
    runs = clean_runs(log)

    def side(name: str) -> list[Column]:
        is_side = F.col("variant") == name
        return [
            F.avg(F.when(is_side, F.col("seconds"))).alias(f"{name}_t"),
            F.max(F.when(is_side, F.col("distinct_words"))).alias(f"{name}_w"),
        ]

    per = runs.groupBy("run_id").agg(
        F.min("workload").alias("workload"), *side("rdd"), *side("dataframe")
    )
    per = per.where(F.col("rdd_t").isNotNull() & F.col("dataframe_t").isNotNull())
    r, d = F.col("rdd_t"), F.col("dataframe_t")
    return per.select(
        "run_id",
        "workload",
        F.struct(r.alias("execution_time"), F.col("rdd_w").alias("word_count")).alias("rdd"),
        F.struct(d.alias("execution_time"), F.col("dataframe_w").alias("word_count")).alias(
            "dataframe"
        ),
        F.struct(
            speedup(r, d).alias("speedup"),
            improvement_pct(r, d).alias("improvement_percentage"),
            F.when(d < r, "dataframe").otherwise("rdd").alias("faster_approach"),
            F.abs(r - d).alias("time_difference"),
        ).alias("comparison"),
    )


RUN_RECORD_SCHEMA = (
    "run_id bigint, workload string, "
    "rdd struct<execution_time:double,word_count:bigint>, "
    "dataframe struct<execution_time:double,word_count:bigint>, "
    "comparison struct<speedup:double,improvement_percentage:double,"
    "faster_approach:string,time_difference:double>"
)
