"""Near-duplicate documents by weighted MinHash signatures of word shingles.

DartMinHash: every element of a weighted set owns a region as large as its
weight, and hashed darts fall into it at the same places in every document.
A document keeps, for each coordinate of its signature, the earliest dart that
hit its own regions. Two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity. Documents that agree in a whole
band of coordinates are candidates, and their shingles decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.ragged import binary_array, mix, sum_rows, text_slices, words_of
from wordloom.llm.storage import stored
from wordloom.sources.tables import fresh_output_dir, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Coordinates of a signature, in bands of so many rows. At similarity 0.8 a
#: pair meets in at least one band with a probability above 0.9999.
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
#: Documents of a large bucket that are compared with as many others at a time.
BLOCK = 500
#: Bytes of text that are signed at a time; every word takes some hundred bytes meanwhile.
SIGNED_BYTES = 2 << 20

SIGNATURES = "doc_id long, signature binary, bands array<long>"


def shingles(codes: np.ndarray, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of five words; a shorter text is one run."""
    hashed = pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)
    hashed = hashed[codes] if len(codes) else np.zeros(0, np.uint64)
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + offsets[rows]
    key = np.zeros(len(rows), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = first + k < offsets[rows + 1]
        key[inside] = mix(key[inside] + hashed[first[inside] + k], k + 1)
    return key, rows


def as_sets(elements: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements of each row, in row order, with equal ones told apart by their number.

    So the sets of two rows share as many elements as their multisets do.
    """
    order = np.lexsort((elements, rows))
    elements, rows = elements[order], rows[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    copy = np.arange(len(elements)) - np.repeat(starts, np.diff([*starts, len(elements)]))
    return mix(elements, copy + 1), rows


def dart_signatures(elements: np.ndarray, rows: np.ndarray, n_rows: int, k: int = COORDINATES) -> np.ndarray:
    """Signature of each row's multiset of 64-bit elements, one row of ``k`` 32-bit darts.

    An element that occurs w times has weight w: w unit regions of its own.
    Darts hit a unit region at the arrival times of a Poisson process whose gaps
    are hashes of region and arrival number. Only darts earlier than a limit are
    drawn; a row with an empty coordinate is done again with twice the limit,
    which leaves its earlier darts where they were.
    """
    regions, rows = as_sets(elements, rows)
    sizes = np.bincount(rows, minlength=n_rows)
    limit = k * (np.log(k) + 2) / np.maximum(sizes, 1)
    signature = np.zeros((n_rows, k), np.uint32)
    todo = sizes > 0
    while todo.any():
        own = todo[rows]
        region, row = regions[own], rows[own]
        time, arrival = np.zeros(len(region)), 0
        found_row, found_time, found_dart = [], [], []
        while len(region):
            arrival += 1
            dart = mix(region, arrival)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            early = time < limit[row]
            region, row, time, dart = region[early], row[early], time[early], dart[early]
            found_row.append(row)
            found_time.append(time)
            found_dart.append(mix(dart))
        row, time, dart = map(np.concatenate, (found_row, found_time, found_dart))
        latest_first = np.argsort(-time, kind="stable")
        row, dart = row[latest_first], dart[latest_first]
        signature[todo] = 0
        signature[row, (dart % np.uint64(k)).astype(np.int64)] = (dart >> np.uint64(32)) | np.uint64(1)
        todo &= (signature == 0).any(axis=1)
        limit *= 2
    return signature


def signatures(docs: DataFrame) -> DataFrame:
    """Signature and band keys of each document; both are null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SIGNED_BYTES):
            key, rows = shingles(*words_of(batch.column("text")))
            signed = dart_signatures(key, rows, batch.num_rows)
            bands = np.zeros((len(signed), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + signed[:, k::ROWS], np.arange(1, BANDS + 1))
            offsets = np.arange(len(signed) + 1)
            lists = pa.ListArray.from_arrays(
                pa.array(offsets * BANDS, pa.int32()), pa.array(bands.astype(np.int64).ravel())
            )
            full = pa.array(signed[:, 0] > 0)
            columns = [batch.column("doc_id")]
            for column in (binary_array(signed.ravel(), offsets * COORDINATES), lists):
                columns.append(pc.if_else(full, column, pa.scalar(None, column.type)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "signature", "bands"])

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(sign, SIGNATURES)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Hashes of each document's shingles, as ``doc_id, shingles``; repeated ones count apart."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SIGNED_BYTES):
            elements, rows = as_sets(*shingles(*words_of(batch.column("text"))))
            offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(elements.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def enough_shared(shared: Column | np.ndarray, sizes: Column | np.ndarray) -> Column | np.ndarray:
    """Whether sets of ``sizes`` elements together reach the least similarity by those they share."""
    return shared * (1 + SIMILARITY) >= sizes * SIMILARITY - 1e-9


def similar_links(docs: DataFrame, distinct: DataFrame, folder: str) -> DataFrame:
    """Links between similar documents among ``distinct`` (``doc_id, bands``), with texts from ``docs``.

    In each bucket of a band every document is compared with the bucket's
    centre: the one that meets most others over all its buckets, which in a
    group of edited copies is the text they stem from. Only those unlike it are
    then compared with all others of the bucket.
    """
    entries = distinct.select(F.posexplode("bands").alias("band", "key"), F.col("doc_id").alias("left"))
    sizes = entries.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(sizes, ["band", "key"]), f"{folder}/buckets")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    texts = texts.join(entries.select(F.col("left").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(shingle_sets(texts.distinct()), f"{folder}/shingles")
    degrees = entries.groupBy("left").agg(F.sum("n").alias("degree"))
    entries = entries.drop("n").join(degrees, "left")
    centre = F.max(F.struct("degree", (-F.col("left")).alias("id"))).alias("centre")
    centres = entries.groupBy("band", "key").agg(centre)
    centres = centres.select("band", "key", (-F.col("centre.id")).alias("right"))
    met = stored(entries.join(centres, ["band", "key"]).where("left != right"), f"{folder}/met")

    pairs = met.select("left", "right").distinct()
    pairs = pairs.join(sets.toDF("left", "a"), "left").join(sets.toDF("right", "b"), "right")
    similar = enough_shared(F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b"))
    compared = stored(pairs.select("left", "right", similar.alias("similar")), f"{folder}/compared")
    members = met.join(compared, ["left", "right"]).withColumn("unlike", ~F.col("similar"))
    members = members.select("band", "key", "left", "unlike")
    rest = links_in_buckets(stored(members, f"{folder}/members"), sets)
    links = compared.where("similar").select("left", "right").union(rest)
    return stored(links.distinct(), f"{folder}/links")


def links_in_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of all documents ``unlike`` their bucket's centre among ``members``.

    ``members`` has ``band, key, left, unlike``. Each unlike document is compared
    with all others of its bucket. Those like the centre are linked through it,
    so one link to any of them is enough. A bucket is dealt into blocks of about
    ``BLOCK`` documents, and each pair of blocks is compared by one group, so no
    task holds a whole large bucket and only links become rows.
    """
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    asking = F.ceil(F.count_if("unlike") / BLOCK).cast("int").alias("asking")
    sizes = members.groupBy("band", "key").agg(blocks, asking).where("asking > 0")
    dealt = members.join(sizes, ["band", "key"])

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("left"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    same = "band", "key", "left", "unlike"
    asks = dealt.where("unlike").withColumns({"asks": F.lit(True), "a": block("asking"), "b": every("blocks")})
    answers = dealt.withColumns({"asks": F.lit(False), "a": every("asking"), "b": block("blocks")})
    dealt = asks.union(answers).select(*same, "asks", "a", "b")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        ids, unlike, asks = (rows.column(c).to_numpy() for c in ("left", "unlike", "asks"))
        lists = rows.column("shingles").combine_chunks()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        sizes, own = np.diff(offsets), np.zeros(len(codes), bool)
        left, right = [ids[:0]], [ids[:0]]
        for i in np.flatnonzero(asks):
            mine = codes[offsets[i] : offsets[i + 1]]
            own[mine] = True
            similar = enough_shared(sum_rows(own[codes].astype(np.int64), offsets), sizes + sizes[i]) & ~asks
            own[mine] = False
            found = [*ids[similar & unlike & (ids < ids[i])], *ids[similar & ~unlike][:1]]
            left.append(np.full(len(found), ids[i]))
            right.append(np.array(found, np.int64))
        return pa.table({"left": np.concatenate(left), "right": np.concatenate(right)})

    groups = dealt.join(sets.toDF("left", "shingles"), "left").groupBy("band", "key", "a", "b")
    return groups.applyInArrow(compare, "left long, right long")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest member of each linked document's component, as ``doc_id, class_id``.

    Alternates two steps that tie the larger and the smaller neighbours of each
    node to its smallest neighbour, until every component is one star.
    """
    edges = links.select(F.greatest("left", "right").alias("a"), F.least("left", "right").alias("b"))
    seen, step = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(tied.union(least).distinct(), f"{folder}/star-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("doc_id", "class_id")
        seen, step = state, step + 1


def near_duplicate_classes(docs: DataFrame, folder: str) -> DataFrame:
    """Class of each row of ``docs`` (``doc_id``, ``text``), as ``doc_id, class_id``.

    Documents whose five-word shingles have a weighted Jaccard similarity of
    0.8 or more are linked, and linked documents share a class, named by its
    smallest ``doc_id``. Signatures only find the pairs to compare; a pair at 0.8
    is missed with a probability below 0.0001. A text without words (null, empty) is a class
    of its own; a null ``doc_id`` has a null class; other columns are ignored.
    """
    signed = signatures(docs).withColumn("copy", F.xxhash64("signature", "bands"))
    signed = stored(signed, f"{folder}/signatures")
    with_words = signed.where("signature is not null and doc_id is not null")
    first = F.min(F.struct("doc_id", "bands")).alias("first")
    distinct = stored(with_words.groupBy("copy").agg(first), f"{folder}/distinct").select("copy", "first.*")
    classes = components(similar_links(docs, distinct, folder), folder)
    classes = distinct.select("copy", "doc_id").join(classes, "doc_id", "left")
    classes = classes.select("copy", F.coalesce("class_id", "doc_id").alias("class_id"))
    grouped = with_words.select("doc_id", "copy").join(classes, "copy").drop("copy")
    alone = signed.where("signature is null or doc_id is null")
    return grouped.union(alone.select("doc_id", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Rows of ``docs`` whose document is the first of its class; repeated rows stay once."""
    classes = near_duplicate_classes(docs, folder)
    later = classes.where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def classify_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_classes(docs, fresh_output_dir(spark, "near_duplicates"))
