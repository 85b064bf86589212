"""Packing of documents into training windows of fixed length.

Sum-of-squares packing: a document goes, as it arrives, to the fill level that
leaves the smallest sum of squared counts of partly filled windows. Even counts
over all levels mean that a fitting window exists for almost every length, so
little is padded. Each partition packs its own documents in one pass without a
shuffle; its state is one array of levels and the pieces of its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.encoder import TextEncoder, tokenizer_path
from wordloom.llm.ragged import text_slices
from wordloom.sources.tables import read_table

#: Tokens of a training window.
WINDOW = 1024
#: Bytes of text encoded in one step: a step takes about 25 times its text in memory.
STEP_BYTES = 4 << 20
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class LevelPacker:
    """Chooses a window and an offset for each length below the window size."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window)]

    def place(self, length: int, piece: tuple) -> list:
        """Put a piece into a window and return that window's pieces.

        Moving a window from level h to h + length changes the sum of squares
        by 2 * (counts[h + length] - counts[h]) + 2; a full window leaves the
        sum, and a new one has no old level. Ties go to the fullest window.
        """
        before = self.counts[1 : self.window - length + 1]
        change = 2 * (self.counts[length + 1 :] - before) + 2
        change[-1] -= 1
        change = np.where(before > 0, change, np.iinfo(np.int64).max)
        level = self.window - length - int(np.argmin(change[::-1]))
        if change[level - 1] <= 2 * self.counts[length] + 1:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        else:
            level, pieces = 0, []
        pieces.append(piece)
        if level + length < self.window:
            self.open[level + length].append(pieces)
            self.counts[level + length] += 1
        return pieces

    def rest(self) -> Iterator[tuple]:
        """Pieces of all windows that are still open, fullest first."""
        for windows in reversed(self.open):
            for pieces in windows:
                yield from pieces


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into windows of ``window`` tokens.

    Each document is its token ids followed by ``end_id``. Full windows are cut
    from its front; the rest shares a window with other documents. What is left
    in open windows at the end of a partition is laid end to end and cut at the
    window size, so a partition pads one window at most. Returns one row per
    piece: the document, the piece's start and length in it, the document's
    tokens, the window and the offset there, and the ids as little-endian
    unsigned 32-bit integers. Pieces fill each window from offset 0 without
    gaps. A null text is an empty one; repeated rows are documents of their
    own; other columns are ignored; an empty table gives no pieces.
    """
    names = [field.split()[0] for field in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        packer = LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, total, ids in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def batch_of_rows() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            types = [*[pa.int64()] * 6, pa.binary()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in text_slices(batches, STEP_BYTES):
            ids, lengths = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id)).astype("<u4")
            ends = np.cumsum(lengths + 1).tolist()
            for doc_id, first, end in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends):
                total = end - first
                full = total - total % window
                for start in range(0, full, window):
                    close([(doc_id, start, total, ids[first + start : first + start + window])])
                if full < total:
                    piece = (doc_id, full, total, ids[first + full : end].copy())
                    pieces = packer.place(total - full, piece)
                    if sum(len(p[3]) for p in pieces) == window:
                        close(pieces)
            yield batch_of_rows()
        last: list[tuple] = []
        free = window
        for doc_id, start, total, ids in packer.rest():
            while len(ids):
                last.append((doc_id, start, total, ids[:free]))
                start, ids, free = start + len(last[-1][3]), ids[free:], free - len(last[-1][3])
                if not free:
                    close(last)
                    last, free = [], window
        if last:
            close(last)
        yield batch_of_rows()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in windows of 1,024 byte-level BPE tokens, with a checksum of their ids."""
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of ``documents`` into windows of 1,024 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))
