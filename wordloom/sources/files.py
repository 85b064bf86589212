"""File sinks and scans: lossless CSV, frequency listings, per-key text files.

Ordered output is written as a range-partitioned sort: every task writes one
contiguous, sorted slice, and part files in name order concatenate to the
whole ordered table. ``single_file=True`` funnels the (already sorted) slices
through one task instead; it is meant for results such as a top-k listing,
never for a corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import broadcast_if_small

# Stands for null in CSV files. It holds a space and a control character, so
# no token of any profile can equal it: white-space profiles never keep a
# space inside a token, and the cleaning profiles never keep U+0001.
CSV_NULL_MARKER = "\u0001 \u0001"

LISTING_TITLE = "Word Count Results (RDDs)"
LISTING_RULE = "=" * 40

# Most input splits a numbered scan broadcasts when numbering lines.
MAX_SPLITS_BROADCAST = 1_000_000
# Line numbers between the places at which per-key text is cut into files.
LINES_PER_FILE = 1_000_000


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as one row per line (column ``value``), terminators removed.

    Lines end at LF, CR or CRLF. A large file is split across tasks by
    byte range, so one file never has to be read by a single task.
    """
    return spark.read.text(paths)


ACCEPTED = "accepted"
OUTCOME = "outcome"


def write_outcomes(df: DataFrame, path: str, reason: str = "reason") -> None:
    """Write accepted and rejected rows in one pass, partitioned by outcome.

    Rows with a null ``reason`` land in ``outcome=accepted``, the others in
    ``outcome=<reason>``; the input is computed once however many outcomes
    there are.
    """
    outcome = F.coalesce(F.col(reason), F.lit(ACCEPTED)).alias(OUTCOME)
    rows = df.select(*[c for c in df.columns if c != reason], outcome)
    rows.write.mode("overwrite").partitionBy(OUTCOME).parquet(path)


def _outcomes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {OUTCOME} string").parquet(path)


def read_accepted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Accepted rows written by :func:`write_outcomes` (``schema`` without outcome)."""
    rows = _outcomes(spark, path, schema)
    return rows.where(F.col(OUTCOME) == ACCEPTED).drop(OUTCOME)


def read_rejected(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rejected rows written by :func:`write_outcomes`, with their ``reason``."""
    rows = _outcomes(spark, path, schema)
    return rows.where(F.col(OUTCOME) != ACCEPTED).withColumnRenamed(OUTCOME, "reason")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header so that every string reads back unchanged.

    White space is not trimmed, every field is quoted, and null is written as
    :data:`CSV_NULL_MARKER` so that an empty string stays an empty string.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("lineSep", "\n")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def listing_rows(counts: DataFrame, vocabulary_size: Column) -> DataFrame:
    """The lines of a frequency listing with their sort keys.

    ``counts`` holds ``word, count``; ``vocabulary_size`` is a scalar column
    with the number of distinct words. The header is the title, a rule of 40
    ``=``, ``Total unique words: N`` and a blank line; then one ``word: count``
    line per word by count descending, word ascending. Columns: ``section``
    (0 header, 1 body), ``key`` and ``word`` (order within a section), ``line``.
    """
    spark = counts.sparkSession
    header = spark.range(1).select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("key"), F.lit(LISTING_TITLE).alias("line")),
                F.struct(F.lit(2).alias("key"), F.lit(LISTING_RULE).alias("line")),
                F.struct(
                    F.lit(3).alias("key"),
                    F.concat(F.lit("Total unique words: "), vocabulary_size.cast("string")).alias(
                        "line"
                    ),
                ),
                F.struct(F.lit(4).alias("key"), F.lit("").alias("line")),
            )
        ).alias("h")
    ).select(
        F.lit(0).alias("section"),
        F.col("h.key").cast("bigint").alias("key"),
        F.lit("").alias("word"),
        F.col("h.line").alias("line"),
    )
    body = counts.select(
        F.lit(1).alias("section"),
        F.negative(F.col("count")).cast("bigint").alias("key"),
        "word",
        F.concat_ws(": ", F.col("word"), F.col("count").cast("string")).alias("line"),
    )
    return header.unionByName(body)


def write_listing(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write :func:`listing_rows` as a UTF-8 text file in listing order.

    The sort is range-partitioned, so part files in name order form the
    listing; ``single_file`` funnels the sorted slices through one task.
    """
    ordered = rows.orderBy("section", "key", "word").select("line")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").text(path)


def write_text_per_key(
    lines: DataFrame, path: str, key: str, order: str, value: str, step: int = LINES_PER_FILE
) -> None:
    """The ``value`` lines of each ``key`` in ``order``, as text in a folder of its own.

    ``order`` is a line number. Every key is cut at the same line numbers, each
    ``step`` lines apart, and the lines between two cuts lie whole in one file.
    So a text of up to ``step`` lines is one file, and a longer one is written
    by several tasks as part files whose name order is the line order.
    """
    sliced = lines.withColumn("_slice", F.floor((F.col(order) - 1) / F.lit(step)))
    ordered = sliced.repartitionByRange(key, "_slice").sortWithinPartitions(key, order)
    ordered.select(key, F.col(value).alias("value")).write.mode("overwrite").partitionBy(key).text(path)


def scan_numbered_lines(
    spark: SparkSession, path: str, key: str | None = None, line_end: str | None = None
) -> DataFrame:
    """Scan text files back with line numbers: ``[key,] seq, value``.

    ``seq`` is the 1-based line position within the files of a ``key`` folder
    (written by :func:`write_text_per_key`), or within all files of ``path``
    taken in name order when ``key`` is None. Lines keep their order inside
    each input split; a small table with one row per split (file, start
    offset, first row id, row count) turns split-local positions into file
    positions with a running sum, so no file is ever read by a single task.
    The scan is checkpointed first: both sides of the join then see the same
    splits, however many cores there are when either runs. By default lines end
    at LF, CR or CRLF; text written by this module ends them at ``"\\n"`` only.
    """
    group = [F.col(key).cast("bigint").alias(key)] if key else []
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    raw = reader.text(path).select(
        *group,
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    ).checkpoint()
    keys = [key] if key else []
    split_cols = [*keys, "_file", "_block", "_pid"]
    splits = raw.groupBy(*split_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = (
        Window.partitionBy(*keys) if keys else Window.partitionBy()
    ).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(broadcast_if_small(splits, MAX_SPLITS_BROADCAST), split_cols)
    seq = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return numbered.select(*keys, seq.cast("bigint").alias("seq"), "value")


def scan_listing(spark: SparkSession, path: str) -> DataFrame:
    """Scan a listing back as ``line_no, line`` (1-based, in file order)."""
    lines = scan_numbered_lines(spark, path, line_end="\n")
    return lines.select(F.col("seq").cast("int").alias("line_no"), F.col("value").alias("line"))
