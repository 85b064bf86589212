"""Word frequency operators: counts, rankings, token tables and stage counts.

All operators are lazy DataFrame -> DataFrame functions. Counting follows one
plan shape: explode the raw pieces of each line, count each distinct raw
piece (partial aggregation happens map-side, before the shuffle), clean only
the distinct pieces, then sum the counts per cleaned word. On natural text
this runs the cleaning regex on a small fraction of the occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.tokenize import first_token, profile


def keep_nonempty(word: Column) -> Column:
    """Generator that yields ``word`` unless it is empty.

    Written as a generator rather than a ``where`` so that Catalyst cannot
    push the (regex) normaliser below the first aggregate and run it on every
    occurrence, and so it is evaluated once per row.
    """
    return F.explode(F.array_remove(F.array(word), ""))


def word_count(
    lines: DataFrame,
    column: str = "value",
    profile_name: str = "unicode",
    by: Sequence[str] = (),
) -> DataFrame:
    """Frequency table ``(*by, word, count)`` of a text column under a profile.

    Rows are unordered; use :func:`by_frequency` for the ranked order. A null
    text gives no tokens. ``by`` keeps grouping keys (e.g. ``file_id``).
    """
    p = profile(profile_name)
    by = list(by)
    pieces = lines.select(*by, F.explode(p.pieces(column)).alias("piece"))
    if not p.cleans:
        return pieces.groupBy(*by, F.col("piece").alias("word")).agg(
            F.count(F.lit(1)).alias("count")
        )
    raw = pieces.groupBy(*by, "piece").agg(F.count(F.lit(1)).alias("n"))
    cleaned = raw.select(*by, keep_nonempty(p.normalize("piece")).alias("word"), "n")
    return cleaned.groupBy(*by, "word").agg(F.sum("n").alias("count"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Order a frequency table by count descending, then word ascending."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ranked 1..k: ``rank, word, count``.

    The limit runs first as a distributed top-k (each task keeps its best k),
    so the unpartitioned ranking window only ever sees ``k`` rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("bigint").alias("rank"), "word", "count")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_type: str = "int",
) -> DataFrame:
    """Top ``k`` rows per group by ``order``, with a 1-based ``rank`` column.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task ships at most ``k`` rows per group; a hot group
    never moves its whole table into one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast(rank_type))


def first_token_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines counted by their first white-space token, kept exactly."""
    first = lines.select(first_token(column).alias("word")).where(F.col("word").isNotNull())
    return first.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_table(
    lines: DataFrame,
    keys: Sequence[str] = ("file_id", "line_no"),
    column: str = "value",
    profile_name: str = "unicode",
) -> DataFrame:
    """One row per kept token: ``*keys, pos, word`` (``pos`` 0-based among kept)."""
    p = profile(profile_name)
    return lines.select(*keys, F.posexplode(p.tokens(column)).alias("pos", "word"))


def stage_counts(
    lines: DataFrame,
    column: str = "value",
    profile_name: str = "unicode",
    by: Sequence[str] = (),
) -> DataFrame:
    """Stage counts ``(*by, lines, raw_tokens, clean_tokens, distinct_words)``.

    ``lines`` counts non-null texts (blank ones included); ``raw_tokens`` the
    pieces the profile splits into (empty pieces too for single-space
    profiles); ``clean_tokens`` the kept tokens; ``distinct_words`` the
    distinct kept tokens. One scan: pieces are counted per distinct raw piece,
    with one marker per line, and only distinct pieces are cleaned. Without
    ``by`` the result is one row, zeros for empty input.
    """
    p = profile(profile_name)
    by = list(by)
    texts = lines.where(F.col(column).isNotNull())
    exploded = texts.select(*by, F.posexplode_outer(p.pieces(column)).alias("pos", "piece"))
    per_piece = exploded.groupBy(*by, "piece").agg(
        F.count("piece").alias("n"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("line_marks"),
    )
    word = p.normalize("piece")
    kept = F.col("piece").isNotNull() & (F.lit(p.keep_empty) | (word != ""))
    staged = per_piece.select(
        *by,
        "n",
        "line_marks",
        F.when(kept, word).alias("word"),
    )
    per_word = staged.groupBy(*by, "word").agg(
        F.sum("line_marks").alias("line_marks"),
        F.sum("n").alias("n"),
    )
    out = per_word.groupBy(*by).agg(
        F.coalesce(F.sum("line_marks"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_tokens"),
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("clean_tokens"),
        F.count("word").cast("bigint").alias("distinct_words"),
    )
    return out


def profile_report(
    lines: DataFrame, column: str = "value", profile_names: Sequence[str] = ("unicode", "ascii")
) -> DataFrame:
    """Stage counts and most frequent word of each profile, from one scan of ``lines``.

    ``profile, lines, raw_tokens, clean_tokens, distinct_words, top_word,
    top_count``, one row per profile also without any line. The pieces of all
    profiles are counted together and cleaned once per distinct piece; ties for
    the top word go to the smallest.
    """
    profiles = [profile(name) for name in profile_names]
    texts = lines.where(F.col(column).isNotNull())
    split = [F.struct(F.lit(p.name).alias("profile"), p.pieces(column).alias("pieces")) for p in profiles]
    by_profile = texts.select(F.explode(F.array(*split)).alias("s"))
    pieces = by_profile.select("s.profile", F.posexplode_outer("s.pieces").alias("pos", "piece"))
    counted = pieces.groupBy("profile", "piece").agg(
        F.count("piece").alias("n"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("line_marks"),
    )
    word = F.lit(None).cast("string")
    for p in profiles:
        cleaned = p.normalize("piece")
        kept = F.when(F.lit(p.keep_empty) | (cleaned != ""), cleaned)
        word = F.when(F.col("profile") == p.name, kept).otherwise(word)
    words = counted.select("profile", "n", "line_marks", word.alias("word")).groupBy("profile", "word").agg(
        F.sum("n").alias("n"), F.sum("line_marks").alias("line_marks")
    )
    is_word = F.col("word").isNotNull()
    found = words.groupBy("profile").agg(
        F.sum("line_marks").alias("lines"),
        F.sum("n").alias("raw_tokens"),
        F.sum(F.when(is_word, F.col("n"))).alias("clean_tokens"),
        F.count("word").alias("distinct_words"),
        F.min(F.when(is_word, F.struct(F.negative("n").alias("n"), "word"))).alias("top"),
    )
    names = lines.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, profile_names))).alias("profile"))
    sizes = [
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        for name in ("lines", "raw_tokens", "clean_tokens", "distinct_words")
    ]
    top = F.col("top.word").alias("top_word"), F.negative("top.n").alias("top_count")
    return names.join(found, "profile", "left").select("profile", *sizes, *top)


def corpus_summary(counts: DataFrame) -> DataFrame:
    """Vocabulary size and top word of a frequency table, in one row.

    ``distinct_words, top_word, top_count``; the top word is the highest count,
    ties to the smallest word; null top values when the table is empty.
    """
    best = F.min(F.struct(F.negative("count").alias("neg"), F.col("word").alias("word")))
    row = counts.agg(F.count(F.lit(1)).alias("distinct_words"), best.alias("best"))
    return row.select(
        "distinct_words",
        F.col("best.word").alias("top_word"),
        F.negative("best.neg").alias("top_count"),
    )


def diff_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Words whose counts differ between two frequency tables.

    ``word, left_count, right_count, delta``; a missing word counts 0. The
    tables are stacked and summed per word (a hash aggregate with a map-side
    step) rather than joined, so neither side is sorted.
    """
    stacked = left.select(
        "word", F.col("count").alias("l"), F.lit(0).cast("bigint").alias("r")
    ).unionByName(
        right.select("word", F.lit(0).cast("bigint").alias("l"), F.col("count").alias("r"))
    )
    summed = stacked.groupBy("word").agg(
        F.sum("l").cast("bigint").alias("left_count"),
        F.sum("r").cast("bigint").alias("right_count"),
    )
    return summed.where(F.col("left_count") != F.col("right_count")).withColumn(
        "delta", F.col("left_count") - F.col("right_count")
    )


__all__ = [
    "by_frequency",
    "corpus_summary",
    "diff_counts",
    "first_token_count",
    "keep_nonempty",
    "profile_report",
    "stage_counts",
    "token_table",
    "top_per_group",
    "top_words",
    "word_count",
]
