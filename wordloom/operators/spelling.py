"""Probable misspellings: words one typing error away from a far more frequent word.

Words are never compared in pairs. Each word is listed under keys that it
shares exactly with the words one edit away:

* the word without one character, and that character's place: all words under
  such a key differ in this one character;
* the word without one character, and the word itself: a longer word meets the
  shorter one it becomes by a deletion;
* the word with two neighbours swapped, together with the word.

Under each key only the most frequent word can be a suggestion. A key has at
most as many words as there are characters, times the word's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.ranking import numbered

#: How many times as frequent as the misspelling a suggestion is.
RATIO = 10


def edit_keys(words: DataFrame) -> DataFrame:
    """``rank, count, side, key, key2`` of every key of ``words``.

    Words on side 1 are near those on side -1, and words on side 0 near each
    other. Keys are two hashes, so long words take no more room than short ones.
    """
    at, size, word = F.col("at"), F.length("word"), F.col("word")
    places = words.select("*", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    start = F.substring(word, F.lit(1), at - 1)
    without = F.concat(start, F.substring(word, at + 1, size))
    swapped = F.concat(start, F.substring(word, at + 1, F.lit(1)), F.substring(word, at, F.lit(1)), F.substring(word, at + 2, size))

    def listed(rows: DataFrame, side: int, *parts: Column) -> DataFrame:
        kind = F.lit(len(parts) * 2 + abs(side))
        return rows.select("rank", "count", F.lit(side).alias("side"), F.xxhash64(kind, *parts).alias("key"), F.hash(kind, *parts).alias("key2"))

    inside = places.where(at > 0)
    pairs = inside.where(at < size).select("*", swapped.alias("swapped")).where(F.col("swapped") != word)
    both = F.least(word, F.col("swapped")), F.greatest(word, F.col("swapped")), F.lit(0)
    return (
        listed(inside, 0, without, at)
        .union(listed(inside, 1, without))
        .union(listed(places.where(at == 0), -1, word))
        .union(listed(pairs, 0, *both))
    )


def suggestions(counts: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``word, count, suggestion, suggestion_count`` from a frequency table ``word, count``.

    The suggestion is the most frequent word one edit away (a character
    inserted, deleted or replaced, or two neighbours swapped), the smallest one
    if several are as frequent. Words without one that is at least ``ratio``
    times as frequent are left out; ``ratio`` is above 1.
    """
    words = numbered(counts.select("word", "count"), [F.desc("count"), F.asc("word")]).checkpoint()
    key = Window.partitionBy("key", "key2")
    entry = F.struct("rank", "count")
    shorter = F.min(F.when(F.col("side") <= 0, entry)).over(key)
    longer = F.min(F.when(F.col("side") >= 0, entry)).over(key)
    best = F.when(F.col("side") == -1, longer).otherwise(shorter)
    found = edit_keys(words).select("rank", "count", best.alias("best"))
    found = found.where(F.col("best.count") >= F.col("count") * ratio)
    found = found.groupBy("rank").agg(F.min("best.rank").alias("best"))
    named = found.join(words, "rank").select("word", "count", "best")
    suggested = words.select(F.col("rank").alias("best"), F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    return named.join(suggested, "best").drop("best")
