"""Current corpus lines: collapse re-deliveries to the latest version per line.

Corpus lines arrive more than once: the same ``(file_id, line_no)`` can be
delivered again, at the same or a later ``ingested_at``, sometimes with an
edited ``value``. Every corpus query works on the *current* lines, i.e. the
row with the latest ``ingested_at`` per line (rows tied on it are identical).

The collapse is one aggregation on ``(file_id, line_no)``. Its partial step
runs map-side, before the shuffle, so copies of one line collapse where they
are read: even a line delivered millions of times (a hot group of copies)
ships one row per map task. The latest version is a string, which hash
aggregation cannot buffer, so both steps are sort-based. The key is otherwise
never skewed (a hot file spreads over its line numbers), and the shuffle also
spreads input that arrives in a few large row groups over all tasks, so
tokenizing after it uses the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")


def current_lines(corpus_lines: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per ``(file_id, line_no)``: the latest delivered version.

    Columns: file_id, line_no, value, ingested_at (+ n_copies, the number of
    delivered rows for the line, exact copies included, if ``with_copies``).
    The value of the latest version is kept even when it is null.
    """
    latest = F.max(F.struct("ingested_at", "value")).alias("latest")
    aggs = [latest]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = corpus_lines.groupBy(*LINE_KEY).agg(*aggs)
    cols = [
        "file_id",
        "line_no",
        F.col("latest.value").alias("value"),
        F.col("latest.ingested_at").alias("ingested_at"),
    ]
    if with_copies:
        cols.append("n_copies")
    return out.select(*cols)


def current_line_bytes(corpus_lines: DataFrame) -> DataFrame:
    """``file_id, line_no, bytes``: UTF-8 size of each line's latest version.

    ``bytes`` is null when the latest value is null. Only the size travels:
    the length is taken before the shuffle and the latest one is kept with a
    fixed-width hash aggregate, so no text is moved or sorted.
    """
    sized = corpus_lines.select(*LINE_KEY, "ingested_at", F.octet_length("value").alias("_b"))
    return sized.groupBy(*LINE_KEY).agg(F.max_by("_b", "ingested_at").alias("bytes"))


def text_lines(corpus_lines: DataFrame) -> DataFrame:
    """Current lines whose value is not null (blank lines included)."""
    return current_lines(corpus_lines).where(F.col("value").isNotNull())
