"""Benchmark-log jobs over ``run_timings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import runs
from wordloom.sources.tables import fresh_output_dir, read_table


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline (rdd) against candidate (dataframe) per workload."""
    return runs.compare_variants(read_table(spark, tables_dir, "run_timings"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, timings and duration statistics per workload and variant."""
    return runs.run_summary(read_table(spark, tables_dir, "run_timings")).select(
        "workload", "variant", "rows", "timed", "runs",
        "mean_seconds", "min_seconds", "max_seconds",
    )


def run_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean duration per workload and variant, with the change from the day before."""
    return runs.daily_trend(read_table(spark, tables_dir, "run_timings"))


def run_record_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one nested JSON document per run and read the documents back."""
    records = runs.run_records(read_table(spark, tables_dir, "run_timings"))
    path = out_dir or fresh_output_dir(spark, "run_record_json")
    records.write.mode("overwrite").json(path)
    return spark.read.schema(runs.RUN_RECORD_SCHEMA).json(path)


_RUNS = """runs AS (
  SELECT DISTINCT timing_id, run_id, workload, lower(trim(variant)) AS variant, seconds,
         distinct_words
  FROM run_timings
)"""

RUN_COMPARISON_SQL = f"""WITH {_RUNS},
m AS (
  SELECT workload, avg(seconds) FILTER (WHERE variant = 'rdd') AS b,
         avg(seconds) FILTER (WHERE variant = 'dataframe') AS c
  FROM runs GROUP BY workload
),
s AS (SELECT *, CASE WHEN c > 0 THEN b / c ELSE 0.0 END AS speedup FROM m
      WHERE b IS NOT NULL AND c IS NOT NULL)
SELECT workload, b AS baseline_seconds, c AS candidate_seconds, speedup,
       CASE WHEN b > 0 THEN (b - c) / b * 100 ELSE 0.0 END AS improvement_pct,
       CASE WHEN c < b THEN 'candidate' ELSE 'baseline' END AS faster,
       abs(b - c) AS difference,
       CASE WHEN speedup > 1.5 THEN 'significant' WHEN speedup > 1.1 THEN 'slight'
            ELSE 'similar' END AS band,
       CASE WHEN speedup > 1.2 THEN 'candidate' ELSE 'baseline' END AS recommended
FROM s"""

RUN_SUMMARY_SQL = f"""WITH {_RUNS}
SELECT workload, variant, count(*) AS rows, count(seconds) AS timed,
       count(DISTINCT run_id) AS runs, avg(seconds) AS mean_seconds,
       min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM runs GROUP BY workload, variant"""

RUN_TREND_SQL = """WITH days AS (
  SELECT workload, lower(trim(variant)) AS variant, CAST(started_at AS DATE) AS day,
         count(*) AS timed, avg(seconds) AS mean_seconds
  FROM (SELECT DISTINCT timing_id, workload, variant, started_at, seconds FROM run_timings)
  WHERE seconds IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, lag(day) OVER w AS previous_day, mean_seconds - lag(mean_seconds) OVER w AS change
FROM days WINDOW w AS (PARTITION BY workload, variant ORDER BY day)"""

RUN_RECORD_JSON_SQL = f"""WITH {_RUNS},
m AS (
  SELECT run_id, min(workload) AS workload,
         avg(seconds) FILTER (WHERE variant = 'rdd') AS r,
         max(distinct_words) FILTER (WHERE variant = 'rdd') AS rw,
         avg(seconds) FILTER (WHERE variant = 'dataframe') AS d,
         max(distinct_words) FILTER (WHERE variant = 'dataframe') AS dw
  FROM runs GROUP BY run_id
)
SELECT run_id, workload,
       {{'execution_time': r, 'word_count': rw}} AS rdd,
       {{'execution_time': d, 'word_count': dw}} AS dataframe,
       {{'speedup': CASE WHEN d > 0 THEN r / d ELSE 0.0 END,
         'improvement_percentage': CASE WHEN r > 0 THEN (r - d) / r * 100 ELSE 0.0 END,
         'faster_approach': CASE WHEN d < r THEN 'dataframe' ELSE 'rdd' END,
         'time_difference': abs(r - d)}} AS comparison
FROM m WHERE r IS NOT NULL AND d IS NOT NULL"""


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "run_comparison",
    "run_record_json",
    "run_summary",
    "run_trend",
)
