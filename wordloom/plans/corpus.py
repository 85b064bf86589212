"""Corpus jobs: word counts, rankings, token tables and statistics.

Each job reads the ``corpus_lines`` table of a tables folder, collapses it to
the current lines and returns a lazy DataFrame. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.tokenize import NON_ASCII_WORD, unicode_clean
from wordloom.operators import frequency as fq
from wordloom.operators.lines import current_line_bytes, current_lines
from wordloom.sources.files import read_lines
from wordloom.sources.tables import read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of the corpus (latest version per line, nulls kept)."""
    return current_lines(read_table(spark, tables_dir, "corpus_lines"))


def _counts(spark: SparkSession, tables_dir: str, profile_name: str) -> DataFrame:
    return fq.word_count(corpus(spark, tables_dir), profile_name=profile_name)


def word_count_text_files(
    spark: SparkSession, paths: str | list[str], profile_name: str = "unicode"
) -> DataFrame:
    """Frequency table of plain UTF-8 text files (a path, folder or glob, or a list)."""
    return fq.word_count(read_lines(spark, paths), profile_name=profile_name)


def stage_counts_text_files(
    spark: SparkSession, paths: str | list[str], profile_name: str = "unicode"
) -> DataFrame:
    """Lines, raw tokens, clean tokens and distinct words of plain text files."""
    return fq.stage_counts(read_lines(spark, paths), profile_name=profile_name)


def summary_text_files(
    spark: SparkSession, paths: str | list[str], profile_name: str = "unicode"
) -> DataFrame:
    """Vocabulary size and most frequent word of plain text files."""
    return fq.corpus_summary(word_count_text_files(spark, paths, profile_name))


def report_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stage counts and most frequent word of plain text files, unicode and ascii profile, in one scan."""
    return fq.profile_report(read_lines(spark, paths))


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of the whole corpus, unicode profile."""
    return _counts(spark, tables_dir, "unicode")


def word_count_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of the whole corpus, ascii profile."""
    return _counts(spark, tables_dir, "ascii")


def word_count_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of lower-cased white-space tokens (punctuation kept)."""
    return _counts(spark, tables_dir, "lower")


def word_count_verbatim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive frequency table of white-space tokens, no cleaning."""
    return _counts(spark, tables_dir, "verbatim")


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of single-space pieces, empty pieces counted."""
    return _counts(spark, tables_dir, "space")


# Word count under the ascii profile as one Spark SQL statement over the lines
# relation. Patterns are bound as named parameters, so their backslashes reach
# the regex engine unchanged. Raw pieces are counted before they are cleaned.
ASCII_WORD_COUNT_QUERY = """
WITH pieces AS (SELECT explode(split(value, ' ')) AS piece FROM {lines}),
raw AS (SELECT piece, count(*) AS n FROM pieces GROUP BY piece),
cleaned AS (
  SELECT explode(array_remove(array(trim(regexp_replace(lower(piece), :non_ascii, ''))), ''))
           AS word,
         n
  FROM raw
)
SELECT word, sum(n) AS count FROM cleaned GROUP BY word
"""


def word_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ascii word count as a single SQL statement over the current lines."""
    return spark.sql(
        ASCII_WORD_COUNT_QUERY,
        args={"non_ascii": NON_ASCII_WORD},
        lines=corpus(spark, tables_dir),
    )


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent unicode words, ranked."""
    return fq.top_words(_counts(spark, tables_dir, "unicode"), k)


def tokens_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept unicode token with its line and position."""
    return fq.token_table(corpus(spark, tables_dir), profile_name="unicode")


def tokens_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept ascii token with its line and position."""
    return fq.token_table(corpus(spark, tables_dir), profile_name="ascii")


def first_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines counted by their first white-space token."""
    return fq.first_token_count(corpus(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current line normalised with the unicode cleaner, with its length."""
    text = unicode_clean("value")
    return corpus(spark, tables_dir).select(
        "file_id",
        "line_no",
        text.alias("text"),
        F.char_length(text).cast("int").alias("n_chars"),
    )


def stage_counts_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, raw tokens, clean tokens and distinct words, unicode profile."""
    return fq.stage_counts(corpus(spark, tables_dir), profile_name="unicode")


def stage_counts_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, raw pieces (empties included), clean tokens and distinct words, ascii."""
    return fq.stage_counts(corpus(spark, tables_dir), profile_name="ascii")


def file_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts per corpus file, unicode profile."""
    return fq.stage_counts(corpus(spark, tables_dir), profile_name="unicode", by=["file_id"])


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size and top word for the unicode and ascii profiles."""
    lines = corpus(spark, tables_dir)
    rows = [
        fq.corpus_summary(fq.word_count(lines, profile_name=name)).select(
            F.lit(name).alias("profile"), "*"
        )
        for name in ("unicode", "ascii")
    ]
    return rows[0].unionByName(rows[1])


def profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words counted differently by the unicode and ascii profiles."""
    lines = corpus(spark, tables_dir)
    return fq.diff_counts(
        fq.word_count(lines, profile_name="unicode"),
        fq.word_count(lines, profile_name="ascii"),
    )


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: current non-null lines, UTF-8 bytes with LF endings, MiB."""
    lines = current_line_bytes(read_table(spark, tables_dir, "corpus_lines"))
    sized = lines.where(F.col("bytes").isNotNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("bytes") + 1).cast("bigint").alias("bytes"),
    )
    return sized.withColumn("mib", F.col("bytes") / F.lit(1048576.0))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word counts per corpus file."""
    return fq.word_count(corpus(spark, tables_dir), by=["file_id"])


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word counts per arrival day of the current lines."""
    lines = corpus(spark, tables_dir).withColumn("day", F.to_date("ingested_at"))
    return fq.word_count(lines, by=["day"])


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent unicode words of each file, ranked."""
    counts = fq.word_count(corpus(spark, tables_dir), by=["file_id"])
    top = fq.top_per_group(counts, ["file_id"], k, [F.desc("count"), F.asc("word")])
    return top.select("file_id", "rank", "word", "count")


# Jobs that take (spark, paths of text files).
TEXT_JOBS = ("report_text_files", "stage_counts_text_files", "summary_text_files", "word_count_text_files")

# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "corpus_size",
    "corpus_summary",
    "file_stage_counts",
    "first_token_count",
    "normalize_text",
    "profile_diff",
    "stage_counts_ascii",
    "stage_counts_unicode",
    "tokens_ascii",
    "tokens_unicode",
    "top_words",
    "top_words_per_file",
    "word_count_ascii",
    "word_count_by_day",
    "word_count_by_file",
    "word_count_lower",
    "word_count_space",
    "word_count_sql",
    "word_count_unicode",
    "word_count_verbatim",
)
