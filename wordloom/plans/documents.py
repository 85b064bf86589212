"""Word counts over a document table whose texts hold many lines.

``documents`` keeps whole texts (with embedded line breaks) in one column.
Texts are split into lines at CRLF, CR or LF first, as a text scan of the
same texts would, so the single-space profiles never glue words across a
line break. Words are counted where the texts are read, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.tokenize import split_lines
from wordloom.operators import frequency as fq
from wordloom.plans.corpus_sql import WS_SQL, unicode_clean_sql
from wordloom.sources.tables import read_table


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, lang, line_no, value``: one row per line of every document text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    lines = docs.select(
        "doc_id", "lang", F.posexplode(split_lines("text")).alias("line_no", "value")
    )
    return lines.withColumn("line_no", (F.col("line_no") + 1).cast("bigint"))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word counts over the lines of all document texts."""
    return fq.word_count(document_lines(spark, tables_dir))


def document_top_words_by_lang(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent unicode words of the documents of each language."""
    counts = fq.word_count(document_lines(spark, tables_dir), by=["lang"])
    top = fq.top_per_group(counts, ["lang"], k, [F.desc("count"), F.asc("word")])
    return top.select("lang", "rank", "word", "count")


def document_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, raw tokens, clean tokens and distinct words of the document texts."""
    return fq.stage_counts(document_lines(spark, tables_dir))


_DOC_LINES = r"""doc_lines AS (
  SELECT doc_id, lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value
  FROM documents
)"""

_DOC_PIECES = f"""pieces AS (
  SELECT lang, unnest(regexp_split_to_array(value, '{WS_SQL}')) AS piece FROM doc_lines
)"""

DOCUMENT_WORD_COUNT_SQL = f"""WITH {_DOC_LINES}, {_DOC_PIECES},
toks AS (SELECT {unicode_clean_sql('piece')} AS word FROM pieces WHERE piece <> '')
SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word"""

DOCUMENT_STAGE_COUNTS_SQL = f"""WITH {_DOC_LINES}, {_DOC_PIECES},
raw AS (SELECT piece FROM pieces WHERE piece <> ''),
toks AS (SELECT {unicode_clean_sql('piece')} AS word FROM raw)
SELECT (SELECT count(*) FROM doc_lines) AS lines,
       (SELECT count(*) FROM raw) AS raw_tokens,
       (SELECT count(*) FROM toks WHERE word <> '') AS clean_tokens,
       (SELECT count(DISTINCT word) FROM toks WHERE word <> '') AS distinct_words"""

DOCUMENT_TOP_WORDS_BY_LANG_SQL = f"""WITH {_DOC_LINES}, {_DOC_PIECES},
toks AS (SELECT lang, {unicode_clean_sql('piece')} AS word FROM pieces WHERE piece <> ''),
counts AS (SELECT lang, word, count(*) AS count FROM toks WHERE word <> '' GROUP BY 1, 2)
SELECT lang, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS rank FROM counts)
WHERE rank <= 10"""


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "document_stage_counts",
    "document_top_words_by_lang",
    "document_word_count",
)
