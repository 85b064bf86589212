"""Token ids of a corpus in compact, block-wise decodable files.

A token file is a Parquet file with one row per block of whole documents. The
ids of a block are packed by Simple-8b: the top four bits of each 64-bit word
select how many ids of how many bits fill its other sixty. An id that needs
more than sixty bits is an escape: its word holds the id's place in the
block's ``escapes``. Files and blocks are in ascending ``doc_id`` order, and a
block stands alone, so readers decode any block with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.encoder import TextEncoder, tokenizer_path
from wordloom.llm.ragged import binary_array, text_slices
from wordloom.sources.tables import fresh_output_dir, read_table

#: Ids per word by selector; each takes 60 // count bits. The selector after these is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 16

#: ``first`` counts the ids of the same part before the block.
BLOCKS = (
    "part long, first long, doc_ids array<long>, n_tokens array<long>, words binary, escapes binary"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words and escaped values of an array of unsigned 64-bit ids."""
    n = len(ids)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    selector = np.full(n, ESCAPE)
    for s in range(ESCAPE - 1, -1, -1):  # the selector with the most ids that fit wins
        wide = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(ids >= np.uint64(1 << int(BITS[s])), out=wide[1:])
        fits = wide[COUNTS[s] : COUNTS[s] + n] == wide[:n]
        selector[fits & (np.arange(n) + COUNTS[s] <= n)] = s
    step, at, starts = COUNTS[selector].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[rows] |= ids[starts[rows] + k] << np.uint64(k * BITS[s])
    return words, ids[starts[chosen == ESCAPE]]


def unpack_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Inverse of ``pack_ids``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        first = ends[rows] - COUNTS[s]
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            values = (words[rows] >> np.uint64(k * BITS[s])) & mask
            ids[first + k] = escapes[values.astype(np.int64)] if s == ESCAPE else values
    return ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode the texts of ``docs`` and write them as token files in ``doc_id`` order.

    Every document is its ids followed by ``end_id``. A null text is an empty
    one; rows without a ``doc_id`` come first; repeated rows are all written;
    other columns are ignored; an empty table gives files without blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        part, first = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
            lengths = lengths + 1
            ends = np.cumsum(lengths)
            last = np.flatnonzero(np.diff((ends - lengths) // BLOCK_IDS, append=-1)) + 1
            packed, first_doc, first_id = [], 0, 0
            for end_doc in last.tolist():
                words, escapes = pack_ids(ids[first_id : ends[end_doc - 1]])
                docs_of_block = batch.column("doc_id").slice(first_doc, end_doc - first_doc)
                packed.append(
                    (
                        part,
                        first,
                        docs_of_block.to_pylist(),
                        lengths[first_doc:end_doc].tolist(),
                        words.astype("<u8").tobytes(),
                        escapes.astype("<u8").tobytes(),
                    )
                )
                first += int(ends[end_doc - 1] - first_id)
                first_doc, first_id = end_doc, ends[end_doc - 1]
            longs = pa.list_(pa.int64())
            types = [pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*packed), types)]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in BLOCKS.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: id, first token's place in the corpus, tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. The driver learns one
    total per written part, as many numbers as the write had tasks.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("ids")).orderBy("part")
    totals = parts.collect()
    starts = dict(zip([r.part for r in totals], accumulate([0, *(r.ids for r in totals)])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                words, escapes = (np.frombuffer(block[c], "<u8") for c in ("words", "escapes"))
                ids = unpack_ids(words, escapes).astype("<u4")
                offsets = np.concatenate([[0], np.cumsum(np.array(block["n_tokens"], np.int64))])
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(offsets[:-1] + block["first"] + starts[block["part"]]),
                    pa.array(np.diff(offsets)),
                    binary_array(ids, offsets),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in DOCUMENTS.split(", ")])

    return blocks.mapInArrow(decode, DOCUMENTS)


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` as token files and return what they hold, per document."""
    path = fresh_output_dir(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, path=path)
    stored = read_token_files(spark, path)
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
