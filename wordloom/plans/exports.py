"""Jobs over raw CSV frequency exports (``freq_exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources import csv_records as csv
from wordloom.sources.files import read_accepted, read_rejected, write_outcomes
from wordloom.sources.tables import fresh_output_dir, read_table


RECORD_SCHEMA = "export_id bigint, line_no bigint, raw string, word string, count int"


def csv_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exports read with no header handling and no schema: ``_c0, _c1`` strings."""
    return csv.untyped_records(read_table(spark, tables_dir, "freq_exports"))


def csv_frequency_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Valid ``word STRING, count INT`` records; invalid lines quarantined with a reason.

    Valid records and the quarantine are written in one pass, as the outcome
    ``accepted`` and one outcome per reason (see :func:`quarantined_records`);
    returns the valid records as written.
    """
    out = out_dir or fresh_output_dir(spark, "csv_frequency_ingest")
    records = csv.typed_records(read_table(spark, tables_dir, "freq_exports"))
    write_outcomes(records, out)
    valid = read_accepted(spark, out, RECORD_SCHEMA)
    return valid.select("export_id", "line_no", "word", "count")


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """``export_id, line_no, raw, reason`` of the lines an ingest run rejected."""
    rejected = read_rejected(spark, out_dir, RECORD_SCHEMA)
    return rejected.select("export_id", "line_no", "raw", "reason")


def merge_exports(exports: DataFrame) -> DataFrame:
    """One frequency table from all valid records: ``word, count, exports``."""
    valid, _ = csv.split_valid(csv.typed_records(exports))
    return valid.groupBy("word").agg(
        F.sum(F.col("count").cast("bigint")).alias("count"),
        F.count_distinct("export_id").alias("exports"),
    )


def merge_frequency_exports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge every valid export into one written frequency table."""
    out = out_dir or fresh_output_dir(spark, "merge_frequency_exports")
    merge_exports(read_table(spark, tables_dir, "freq_exports")).write.mode("overwrite").parquet(
        out
    )
    return spark.read.parquet(out)


_TWO = r"""^("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?)\z"""
_LOOSE = r"""("(?:[^"]|"")*(?:"|\z)|[^,]*)"""


def _unquote_sql(f: str) -> str:
    return (
        f"CASE WHEN {f} = '' THEN NULL "
        f"WHEN {f} LIKE '\"%' AND regexp_matches({f}, '^\"(?:[^\"]|\"\")*\"\\z') AND length({f}) >= 2 "
        f"THEN replace({f}[2:-2], '\"\"', '\"') "
        f"WHEN {f} LIKE '\"%' THEN replace({f}[2:], '\"\"', '\"') ELSE {f} END"
    )


_LINES = r"""l AS (
  SELECT export_id, line_no, raw, regexp_replace(raw, '\r\z', '') AS line FROM freq_exports
)"""

CSV_UNTYPED_SQL = f"""WITH {_LINES},
p AS (
  SELECT export_id, line_no,
         regexp_extract(line, '^{_LOOSE}', 1) AS f0,
         regexp_matches(line, '^{_LOOSE},') AS has1,
         regexp_extract(line, '^{_LOOSE},{_LOOSE}', 2) AS f1
  FROM l WHERE line <> ''
)
SELECT export_id, line_no, {_unquote_sql('f0')} AS _c0,
       CASE WHEN has1 THEN {_unquote_sql('f1')} END AS _c1
FROM p"""

_VALID = f"""{_LINES},
p AS (
  SELECT export_id, line_no,
         regexp_extract(line, '{_TWO}', 1) AS f0, regexp_extract(line, '{_TWO}', 2) AS f1
  FROM l
  WHERE line <> '' AND NOT (line_no = 1 AND line = 'word,count')
    AND regexp_matches(line, '{_TWO}')
),
u AS (
  SELECT export_id, line_no, coalesce({_unquote_sql('f0')}, '') AS word,
         coalesce({_unquote_sql('f1')}, '') AS cnt
  FROM p
),
v AS (
  SELECT export_id, line_no, word, CAST(cnt AS BIGINT) AS count FROM u
  WHERE word <> '' AND regexp_full_match(cnt, '[0-9]{{1,10}}')
    AND CAST(cnt AS BIGINT) <= 2147483647
)"""

CSV_FREQUENCY_INGEST_SQL = f"""WITH {_VALID}
SELECT export_id, line_no, word, CAST(count AS INTEGER) AS count FROM v"""

MERGE_FREQUENCY_EXPORTS_SQL = f"""WITH {_VALID}
SELECT word, CAST(sum(count) AS BIGINT) AS count, count(DISTINCT export_id) AS exports
FROM v GROUP BY word"""


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "csv_frequency_ingest",
    "csv_untyped",
    "merge_frequency_exports",
)
