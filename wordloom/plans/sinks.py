"""Export jobs: frequency CSV and listings, format round trips, corpus text files.

Each job writes below a fresh folder of the cluster's shared folder (or a
folder the caller names) and returns what it wrote, scanned back lazily. A
frequency table that feeds more than one output is checkpointed once rather
than recomputed from the corpus for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import frequency as fq
from wordloom.plans import corpus_sql
from wordloom.plans.corpus import corpus, corpus_summary, word_count_text_files
from wordloom.sources import files
from wordloom.sources.tables import fresh_output_dir

FREQUENCY_SCHEMA = "word string, count bigint"
SUMMARY_JSON_SCHEMA = (
    "profile string, summary struct<distinct_words:bigint, top:struct<word:string, count:bigint>>"
)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or fresh_output_dir(spark, job)


def export_report(counts: DataFrame, k: int = 10) -> DataFrame:
    """Vocabulary size and the top ``k`` words of a frequency table, one row."""
    top = fq.top_words(counts, k)
    size = counts.agg(F.count(F.lit(1))).scalar()
    return top.agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top_words")
    ).select(size.alias("distinct_words"), "top_words")


def export_counts(counts: DataFrame, out: str) -> DataFrame:
    """Write a frequency table as ordered CSV below ``out/counts`` and its report below ``out/report``."""
    files.write_csv(fq.by_frequency(counts), f"{out}/counts")
    written = files.read_csv(counts.sparkSession, f"{out}/counts", FREQUENCY_SCHEMA)
    export_report(written).write.mode("overwrite").json(f"{out}/report")
    return fq.by_frequency(written)


def ascii_word_count_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The ascii frequency table written as ordered CSV with a header, and a report.

    Returns the table as read back from the CSV with the declared schema, in
    order (count descending, word ascending).
    """
    counts = fq.word_count(corpus(spark, tables_dir), profile_name="ascii")
    return export_counts(counts, _out(spark, "ascii_word_count_export", out_dir))


def export_word_count_text_files(
    spark: SparkSession, paths: str | list[str], out_dir: str | None = None, profile_name: str = "unicode"
) -> DataFrame:
    """Count the words of plain text files and export them: ordered CSV and a report.

    Takes a path, folder or glob, or a list of them, the output folder and the
    tokenizer profile. Returns the table as read back, most frequent word first.
    """
    counts = word_count_text_files(spark, paths, profile_name)
    return export_counts(counts, _out(spark, "word_count_text_files", out_dir))


def unicode_word_count_listing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The unicode frequency table written as a listing file, plus a top-10 report.

    The listing's body is the whole table in order; it is written as a
    range-partitioned sort, so its part files in name order form the listing.
    Returns the frequency table in listing order.
    """
    out = _out(spark, "unicode_word_count_listing", out_dir)
    counts = fq.word_count(corpus(spark, tables_dir), profile_name="unicode").checkpoint()
    vocabulary = counts.agg(F.count(F.lit(1))).scalar()
    files.write_listing(files.listing_rows(counts, vocabulary), f"{out}/listing")
    export_report(counts).write.mode("overwrite").json(f"{out}/report")
    return fq.by_frequency(counts)


def frequency_listing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50
) -> DataFrame:
    """The top 50 unicode words as a listing file, scanned back as ``line_no, line``."""
    out = _out(spark, "frequency_listing", out_dir)
    counts = fq.word_count(corpus(spark, tables_dir), profile_name="unicode").checkpoint()
    vocabulary = counts.agg(F.count(F.lit(1))).scalar()
    top = fq.top_words(counts, k).select("word", "count")
    files.write_listing(files.listing_rows(top, vocabulary), f"{out}/listing", single_file=True)
    return files.scan_listing(spark, f"{out}/listing")


def csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The space-profile frequency table through CSV files and back, unchanged."""
    out = _out(spark, "csv_roundtrip", out_dir)
    counts = fq.word_count(corpus(spark, tables_dir), profile_name="space")
    files.write_csv(counts, out)
    return files.read_csv(spark, out, FREQUENCY_SCHEMA)


def orc_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The unicode frequency table through ORC files and back, unchanged."""
    out = _out(spark, "orc_roundtrip", out_dir)
    fq.word_count(corpus(spark, tables_dir)).write.mode("overwrite").orc(out)
    return spark.read.orc(out)


def json_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-profile corpus summary through nested JSON and back, flattened."""
    out = _out(spark, "json_roundtrip", out_dir)
    summary = corpus_summary(spark, tables_dir)
    nested = summary.select(
        "profile",
        F.struct(
            "distinct_words",
            F.struct(F.col("top_word").alias("word"), F.col("top_count").alias("count")).alias(
                "top"
            ),
        ).alias("summary"),
    )
    nested.write.mode("overwrite").json(out)
    back = spark.read.schema(SUMMARY_JSON_SCHEMA).json(out)
    return back.select(
        "profile",
        F.col("summary.distinct_words").alias("distinct_words"),
        F.col("summary.top.word").alias("top_word"),
        F.col("summary.top.count").alias("top_count"),
    )


def export_corpus_text(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each file's current lines written as text in line order, scanned back.

    Every file is cut at each millionth line number, so no task writes more.
    """
    out = _out(spark, "export_corpus_text", out_dir)
    lines = corpus(spark, tables_dir).where(F.col("value").isNotNull())
    files.write_text_per_key(lines, out, "file_id", "line_no", "value")
    return files.scan_numbered_lines(spark, out, "file_id", line_end="\n")


ASCII_WORD_COUNT_EXPORT_SQL = corpus_sql.WORD_COUNT_ASCII_SQL
UNICODE_WORD_COUNT_LISTING_SQL = corpus_sql.WORD_COUNT_UNICODE_SQL
CSV_ROUNDTRIP_SQL = corpus_sql.WORD_COUNT_SPACE_SQL
ORC_ROUNDTRIP_SQL = corpus_sql.WORD_COUNT_UNICODE_SQL
JSON_ROUNDTRIP_SQL = corpus_sql.CORPUS_SUMMARY_SQL

FREQUENCY_LISTING_SQL = f"""WITH counts AS ({corpus_sql.WORD_COUNT_UNICODE_SQL}),
body AS (
  SELECT CAST(4 + row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS line_no,
         word || ': ' || CAST(count AS VARCHAR) AS line
  FROM counts ORDER BY count DESC, word LIMIT 50
)
SELECT 1 AS line_no, 'Word Count Results (RDDs)' AS line
UNION ALL SELECT 2, repeat('=', 40)
UNION ALL SELECT 3, 'Total unique words: ' || CAST((SELECT count(*) FROM counts) AS VARCHAR)
UNION ALL SELECT 4, ''
UNION ALL SELECT line_no, line FROM body"""

EXPORT_CORPUS_TEXT_SQL = f"""WITH {corpus_sql.CURRENT_LINES}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS seq, value
FROM cur WHERE value IS NOT NULL"""


# Jobs that take (spark, paths of text files).
TEXT_JOBS = ("export_word_count_text_files",)

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "ascii_word_count_export",
    "csv_roundtrip",
    "export_corpus_text",
    "frequency_listing",
    "json_roundtrip",
    "orc_roundtrip",
    "unicode_word_count_listing",
)
