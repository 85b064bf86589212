"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. It is spent on complete passes over the
source first; what is left goes to single documents by Efraimidis-Spirakis
sampling: each document draws an exponential key divided by its quality, and
the smallest keys are taken until the budget is used up.

The running sum along the keys is cut in two steps, so that a source of any
size spreads over all tasks: sizes are summed per range of keys, and only the
documents of the one range in which a source's budget ends are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.storage import stored
from wordloom.operators.joins import broadcast_if_small
from wordloom.sources.tables import fresh_output_dir, read_table

#: Ranges of keys per source; one of them is sorted.
RANGES = 1 << 12
#: Least quality of a document, so that each one can be drawn.
LEAST_QUALITY = 0.1


def word_count(text: str) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for a null text."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def letter_share(text: str) -> Column:
    """Quality of a text: the share of its characters that are letters."""
    others = F.length(F.regexp_replace(text, r"\p{L}+", ""))
    share = F.try_divide(F.length(text) - others, F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(LEAST_QUALITY))


def source_targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Add ``target``, ``passes`` and ``extra`` to ``sources`` (``source_size``, ``weight``).

    The targets share the words of all sources by weight. None exceeds
    ``repeats`` times its source's size; what it would get beyond that goes to
    the others by their weights, until none is above its limit. A source meets
    its limit if the words suffice to fill every source up to the same words
    per weight, which running sums in the order of that ratio tell at once.
    """
    limit, weight = F.col("source_size") * repeats, F.col("weight")
    everything = Window.partitionBy()
    filled = Window.orderBy(limit / weight, "source").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything)
    heavier = F.sum(weight).over(everything) - F.sum(weight).over(filled)
    needed = F.sum(limit).over(filled) + limit / weight * heavier
    known = sources.withColumn("_full", needed <= total)
    left = total - F.sum(F.when(F.col("_full"), limit).otherwise(0)).over(everything)
    level = left / F.sum(F.when(F.col("_full"), 0).otherwise(weight)).over(everything)
    known = known.withColumn(
        "target", F.when(F.col("_full"), limit.cast("double")).otherwise(level * weight)
    )
    words = F.round("target").cast("long")
    passes = F.when(F.col("_full"), repeats).otherwise(F.floor(words / F.col("source_size")))
    known = known.withColumn("passes", passes.cast("long"))
    return known.withColumn("extra", words - F.col("passes") * F.col("source_size")).drop("_full")


def mix_documents(
    docs: DataFrame, weights: DataFrame, folder: str, repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How many words of each document of ``docs`` (``doc_id``, ``text``, ``source``) a mix takes.

    ``weights`` holds one positive ``weight`` per ``source``; the mix has as
    many words as ``docs``. Returns ``doc_id, source, size, source_size,
    target, taken``, one row per document. ``taken`` counts repeats; its sum
    over a source is the rounded target, for which the last document drawn
    gives only its first words. Draws depend on ``doc_id`` and ``seed`` alone,
    so a rerun takes the same. Null sources are a source of their own; a null
    or blank text has size 0 and gives nothing; repeated rows are documents of
    their own; other columns are ignored; an empty table gives no rows.
    ``folder`` takes the sizes of all documents. One row per source passes
    through a single task.
    """
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            word_count("text").alias("size"),
            letter_share("text").alias("quality"),
        ),
        f"{folder}/sizes",
    )
    sums = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("quality").alias("mean_quality")
    )
    weights = weights.select(F.col("source").alias("_source"), "weight")
    weighed = sums.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = stored(source_targets(weighed, repeats), f"{folder}/targets")

    def placed(sources: DataFrame) -> DataFrame:
        """Documents with their source's row, their key and its range."""
        named = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
        found = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
        found = found.withColumn("key", -F.log(uniform) / F.col("quality"))
        place = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
        return found.withColumn("range", F.least(F.floor(place * RANGES), F.lit(RANGES - 1)))

    ranges = placed(targets).where("extra > 0").groupBy("source", "extra", "range").agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (
        ranges.withColumn("before", up_to - F.col("words"))
        .where("before < extra and extra <= before + words")
        .select(F.col("source").alias("_source"), F.col("range").alias("last"), (F.col("extra") - F.col("before")).alias("room"))
    )
    budgets = stored(
        targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"),
        f"{folder}/budgets",
    )
    documents = placed(budgets)
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    before = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    at_end = documents.where("range = last").withColumn("before", before)
    at_end = at_end.withColumn("drawn", F.greatest(F.lit(0), F.least("size", F.col("room") - F.col("before"))))
    others = documents.where("last is null or range != last")
    others = others.withColumn("drawn", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0))
    taken = (F.col("passes") * F.col("size") + F.col("drawn")).cast("long").alias("taken")
    columns = ["doc_id", "source", "size", "source_size", "target", taken]
    return others.select(*columns).unionByName(at_end.select(*columns))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all of ``documents``; its sources in order weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = read_table(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mix_documents(docs, weights, fresh_output_dir(spark, "mixing"))
