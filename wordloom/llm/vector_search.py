"""Exact nearest vectors by inner product, read from sorted lists.

Each component of a block of vectors is a list sorted by value, and a query reads
the lists from their best end. What was read bounds every vector's score from
above, as no unread value is better than the last one read. Reading stops when
few vectors can still reach the best ones, whose scores are then completed. The
bounds of all queries of a block are one matrix product. Queries meet vectors
block by block, so memory is bounded and no pair of vectors is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

#: Vectors of a block, and queries that meet it together (on average).
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
PACKED = "block int, size int, ids binary, vectors binary"
BEST = "query_id long, vec_id long, score long"


def best_of_block(
    queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of all pairs that can be among the ``k`` best of a query in a block.

    Queries and vectors are given by their places; ``own`` marks pairs that take no part.
    """
    n, k = len(vectors), min(k, len(vectors))
    lists = np.sort(vectors, axis=0)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    unread = n // 4
    while True:
        high = positive @ np.maximum(vectors, lists[unread]).T
        high += negative @ np.minimum(vectors, lists[n - 1 - unread]).T
        high[own] = -np.inf
        if not unread:  # the bounds are the scores
            least = np.partition(high, n - k, axis=1)[:, n - k]
        else:
            first = np.argpartition(high, n - k, axis=1)[:, n - k :]
            scores = np.einsum("qd,qkd->qk", queries, vectors[first])
            scores[np.take_along_axis(own, first, axis=1)] = -np.inf
            least = scores.min(axis=1)
        query, found = np.nonzero((high >= least[:, None]) & ~own)
        if not unread:
            return query, found, high[query, found]
        if len(query) <= 8 * k * len(queries):
            return query, found, np.einsum("pd,pd->p", queries[query], vectors[found])
        unread //= 4


def pack_vectors(vectors: DataFrame, per_block: int) -> DataFrame:
    """Vectors (``vec_id``, ``vector``) in evenly filled blocks, apart by their size."""
    blocks = max(1, -(-vectors.count() // per_block))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy()
        ids = rows.column("vec_id").to_numpy()
        columns = [[key[0].as_py()], [key[1].as_py()], [ids.tobytes()], [flat.astype(np.float64).tobytes()]]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        names = [field.split()[0] for field in PACKED.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    keyed = vectors.select("vec_id", "vector", block, F.size("vector").alias("size"))
    return keyed.groupBy("block", "size").applyInArrow(pack, PACKED)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles, exact
    up to 2**53 in a sum); ``is_query`` selects the queries among its rows.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.
    Vectors that are null, empty or without an id take no part; a query meets
    vectors of its own size only; repeated rows count once.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
    usable = usable.select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")).distinct()
    packed = pack_vectors(usable, BLOCK_VECTORS)
    queries = pack_vectors(usable.where("is_query"), BLOCK_QUERIES)
    blocks = packed.select("block", "size", F.col("ids").alias("other_ids"), F.col("vectors").alias("others"))
    last_block = max(1, -(-usable.count() // BLOCK_VECTORS)) - 1
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(last_block))).alias("block")
    # Sizes are estimated before queries are repeated, so a broadcast could fill the driver.
    met = queries.select(everywhere, "size", "ids", "vectors").join(blocks.hint("merge"), ["block", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                others = np.frombuffer(row["others"]).reshape(-1, row["size"])
                other_ids = np.frombuffer(row["other_ids"], np.int64)
                queries = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                ids = np.frombuffer(row["ids"], np.int64)
                query, found, scores = best_of_block(queries, others, ids[:, None] == other_ids, k)
                order = np.lexsort((other_ids[found], -scores, query))
                query = query[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                query_ids, vec_ids, scores = ids[query[best]], other_ids[found[order[best]]], scores[order[best]]
                columns = [pa.array(query_ids), pa.array(vec_ids), pa.array(scores.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    met = met.select("size", "ids", "vectors", "other_ids", "others").repartition(last_block + 1)
    best = met.mapInArrow(search, BEST)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of ``embeddings``.

    Components are scaled to whole numbers, 256 to the unit, so scores are exact.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = rows.where(F.forall("embedding", finite)).select("vec_id", scaled.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)
