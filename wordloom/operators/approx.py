"""Approximate vocabulary size and heavy hitters with mergeable sketches.

Both aggregates keep a fixed-size sketch per group that Spark builds
map-side and merges after the shuffle, so memory per task does not grow with
the data and a hot group costs no more than any other.

* Distinct words: HyperLogLog sketches (``hll_sketch_agg``) per group; the
  overall count is the union of the group sketches, so tokens are scanned once.
* Top words: the frequent-items sketch behind ``approx_top_k``, one per bucket
  of words; its count error is at most about ``3.5 / max_items_tracked`` of the
  bucket's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.frequency import top_words

# log2 of HLL buckets: 2**14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# Items the frequent-items sketch tracks; bounds the count error (see above).
TOP_K_TRACKED = 8192
# Buckets of words with a sketch each.
TOP_K_BUCKETS = 16


def approx_distinct_by(tokens: DataFrame, by: str, column: str = "word") -> DataFrame:
    """``by, approx_distinct`` per group plus one row with ``by`` null for all groups."""
    per = tokens.groupBy(by).agg(F.hll_sketch_agg(column, HLL_LG_K).alias("_sketch"))
    groups = per.select(by, F.hll_sketch_estimate("_sketch").alias("approx_distinct"))
    overall = per.agg(F.hll_union_agg("_sketch").alias("_all")).select(
        F.lit(None).cast(tokens.schema[by].dataType).alias(by),
        F.hll_sketch_estimate("_all").alias("approx_distinct"),
    )
    return groups.unionByName(overall)


def approx_top_words(tokens: DataFrame, k: int = 10, column: str = "word") -> DataFrame:
    """``rank, word, est_count`` of the ``k`` most frequent values of ``column``.

    Words are dealt into buckets by hash, each with a sketch of its own, so no
    task merges the sketches of all others.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(TOP_K_BUCKETS)).alias("_bucket")
    top = F.expr(f"approx_top_k({column}, {int(k)}, {TOP_K_TRACKED})").alias("_top")
    items = tokens.groupBy(bucket).agg(top).select(F.explode("_top").alias("_item"))
    words = items.select(F.col("_item.item").alias("word"), F.col("_item.count").cast("bigint").alias("count"))
    return top_words(words, k).withColumnRenamed("count", "est_count")
