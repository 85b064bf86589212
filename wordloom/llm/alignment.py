"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers encode the whole text. Wherever a token of each ends at the
same byte and the next token of each begins with a space, the text is cut. The
windows in between hold a word or so, and most of them occur again and again:
a window is aligned once for each pair of id tuples and then looked up.

Inside a window, bytes at which tokens of both end cut it into groups, and the
tokens of a group are linked with each other. Spark counts for each linked pair
of ids how many documents hold it. Workers map the sorted counts into memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.encoder import TextEncoder, tokenizer_path
from wordloom.llm.ragged import gather, row_of, sum_rows, text_slices
from wordloom.llm.storage import stored
from wordloom.llm.web_archive import mounted_path
from wordloom.sources.tables import fresh_output_dir, read_table

#: Bytes of text that are aligned in one step.
STEP_BYTES = 2 << 20
#: Windows that a task remembers.
MOST_KNOWN = 300_000
#: Links of a group that are written out one by one.
MOST_LINKS = 1000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)
COUNTED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "n_best long, count_sum long"
)


class Vocabulary:
    """The bytes of each token of a vocabulary, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([token[:1] == b" " for token in tokens])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


class ByteEncoder:
    """Ids of texts that begin with a space, by a byte-level vocabulary."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        byte_of = {shown: byte for byte, shown in self.encoder.characters.items()}
        tokens = [b""] * self.encoder.tokenizer.get_vocab_size()
        for token, i in self.encoder.tokenizer.get_vocab().items():
            known = all(c in byte_of for c in token)
            tokens[i] = bytes(map(byte_of.__getitem__, token)) if known else token.encode()
        self.vocabulary = Vocabulary(tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.encoder.encode(texts)


class PieceEncoder:
    """Ids of texts that begin with a space, by a SentencePiece vocabulary that adds this space.

    No piece goes on after a space that follows another character, so texts are
    cut there and each distinct chunk of a batch is encoded once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        every = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in every]
        tokens = [piece.replace("▁", " ").encode() for piece in pieces]
        for i in filter(self.model.is_byte, every):
            tokens[i] = bytes([int(pieces[i][3:5], 16)])
        if any(" " in token.decode(errors="replace").lstrip(" ") for token in tokens):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.vocabulary = Vocabulary(tokens)
        self.space = self.model.piece_to_id("▁")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        private = map(chr, range(0xE000, 0xF8FF))
        cut = next(c for c in private if not pc.any(pc.match_substring(texts, c)).as_py())
        split = pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", rf"\1{cut} "), cut)
        chunks = split.flatten().dictionary_encode()
        found = self.model.encode([chunk[1:] for chunk in chunks.dictionary.to_pylist()], num_threads=1)
        found = [ids or [self.space] for ids in found]  # a chunk that is one space ends its text
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        codes = chunks.indices.to_numpy(zero_copy_only=False)
        offsets = split.offsets.to_numpy().astype(np.int64)
        flat = gather(ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
        return flat, sum_rows(lengths[codes], offsets - offsets[0])


class KnownWindows:
    """Windows of token ids that a task has aligned, with their groups and linked pairs."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        #: Each id in decimal with room for the mark after it.
        self.shown = Vocabulary([b"%d," % i for i in range(max(len(a.lengths), len(b.lengths)))])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        #: Per window: its groups as text; the number of groups, of links, and of entries of ``pairs`` and ``times``.
        self.texts: list[bytes] = []
        self.sizes = np.zeros((3, 0), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, ids_a: np.ndarray, starts_a: np.ndarray, ids_b: np.ndarray, starts_b: np.ndarray) -> np.ndarray:
        """Number of each window, given both sides' ids and the first token of each window.

        A window's key holds the ids of both sides, those of the second one raised.
        """
        if len(self.numbers) > MOST_KNOWN:
            self.forget()
        sizes_a, sizes_b = np.diff(starts_a, append=len(ids_a)), np.diff(starts_b, append=len(ids_b))
        both = np.empty(len(ids_a) + len(ids_b), np.uint32)
        both[np.arange(len(ids_a)) + np.repeat(starts_b, sizes_a)] = ids_a
        both[np.arange(len(ids_b)) + np.repeat(starts_a + sizes_a, sizes_b)] = ids_b + np.uint32(len(self.a.lengths))
        data, bounds = both.tobytes(), [*(4 * (starts_a + starts_b)).tolist(), 4 * len(both)]
        keys = [data[i:j] for i, j in zip(bounds, bounds[1:])]
        before = len(self.texts)
        new = {key: i for i, key in enumerate(keys) if key not in self.numbers}
        self.numbers.update(zip(new, range(before, before + len(new))))
        if new:
            chosen = np.fromiter(new.values(), np.int64, len(new))
            self._align(
                gather(ids_a, starts_a[chosen], sizes_a[chosen]), sizes_a[chosen],
                gather(ids_b, starts_b[chosen], sizes_b[chosen]), sizes_b[chosen],
            )
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))

    def _align(self, a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> None:
        """Align windows that lie end to end; both sides of each spell the same bytes."""
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, shared), np.searchsorted(ends_b, shared)
        group_a, group_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first_a, first_b = last_a + 1 - group_a, last_b + 1 - group_b
        groups = np.diff(np.searchsorted(last_a, np.cumsum(sizes_a) - 1), prepend=-1)
        group_ends = np.concatenate([[0], np.cumsum(groups)])

        ids = np.empty(len(a) + len(b), np.int64)
        marks = np.full(len(ids), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(first_b, group_a)] = a
        ids[np.arange(len(b)) + np.repeat(last_a + 1, group_b)] = b
        marks[last_a + first_b], marks[last_a + last_b + 1] = ord("|"), ord(";")
        text, lengths = self.shown.joined(ids), self.shown.lengths[ids]
        text[np.cumsum(lengths) - 1] = marks
        data, ends = text.tobytes(), np.cumsum(sum_rows(lengths, np.concatenate([[0], np.cumsum(sizes_a + sizes_b)])))
        self.texts += [data[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]

        links = group_a * group_b
        entries = np.where(links <= MOST_LINKS, links, 0)
        group = np.repeat(np.arange(len(links)), entries)
        place = np.arange(len(group)) - np.repeat(np.cumsum(entries) - entries, entries)
        pairs = a[first_a[group] + place // group_b[group]].astype(np.int64) * len(self.b.lengths)
        pairs += b[first_b[group] + place % group_b[group]]
        times = np.ones(len(pairs), np.int64)
        for i in np.flatnonzero(links > MOST_LINKS):  # each distinct pair of a long group once
            own_a, times_a = np.unique(a[first_a[i] : last_a[i] + 1].astype(np.int64), return_counts=True)
            own_b, times_b = np.unique(b[first_b[i] : last_b[i] + 1], return_counts=True)
            at = int(entries[:i].sum())
            entries[i] = len(own_a) * len(own_b)
            pairs = np.insert(pairs, at, np.add.outer(own_a * len(self.b.lengths), own_b).ravel())
            times = np.insert(times, at, np.multiply.outer(times_a, times_b).ravel())

        sizes = [groups, sum_rows(links, group_ends), sum_rows(entries, group_ends)]
        self.sizes = np.concatenate([self.sizes, sizes], axis=1)
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])


def faithful(texts: pa.Array, vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which texts the bytes of their tokens spell."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    right = sum_rows(vocabulary.lengths[ids], offsets) == sizes
    spelled = vocabulary.joined(ids[np.repeat(right, counts)])
    written = "".join(texts.filter(pa.array(right)).to_pylist()).encode()
    differs = np.concatenate([[0], np.cumsum(spelled != np.frombuffer(written, np.uint8))])
    ends = np.cumsum(sizes * right)
    return right & (differs[ends] == differs[ends - sizes * right])


def cut_windows(
    a: Vocabulary, ids_a: np.ndarray, b: Vocabulary, ids_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First token of each window on both sides; both sides spell the same bytes."""
    starts_a, starts_b = (np.cumsum(v.lengths[ids]) - v.lengths[ids] for v, ids in ((a, ids_a), (b, ids_b)))
    anchors = np.intersect1d(starts_a[a.spaced[ids_a]], starts_b[b.spaced[ids_b]], assume_unique=True)
    return np.searchsorted(starts_a, anchors), np.searchsorted(starts_b, anchors)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of each text of ``docs`` (``doc_id``, ``text``) by two vocabularies.

    A space is put before each text. Returns per document the number of tokens
    of both sides, of groups and of links, a digest of the groups, and the
    distinct linked pairs (the first id times the size of the second vocabulary
    plus the second id) with the times each occurs. Names of special tokens are
    plain text. Null and empty texts, and those that the tokens of either side
    do not spell byte for byte, have no tokens, zeros and an empty digest.
    Repeated rows stay; other columns are ignored; an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = ByteEncoder(byte_file), PieceEncoder(piece_file)
        a, b = one.vocabulary, two.vocabulary
        known = KnownWindows(a, b)
        for batch in text_slices(batches, STEP_BYTES):
            texts = pc.binary_join_element_wise("", pc.fill_null(batch.column("text"), ""), " ")
            (ids_a, n_a), (ids_b, n_b) = one.encode(texts), two.encode(texts)
            good = pc.greater(pc.binary_length(texts), 1).to_numpy(zero_copy_only=False)
            good &= faithful(texts, a, ids_a, n_a) & faithful(texts, b, ids_b, n_b)
            ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
            n_a, n_b = n_a * good, n_b * good
            starts_a, starts_b = cut_windows(a, ids_a, b, ids_b)
            windows = known.find(ids_a, starts_a, ids_b, starts_b)
            ends = np.searchsorted(starts_a, np.concatenate([[0], np.cumsum(n_a)]))
            yield aligned_rows(batch.column("doc_id"), n_a, n_b, known, windows, ends)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def aligned_rows(
    doc_ids: pa.Array, n_a: np.ndarray, n_b: np.ndarray, known: KnownWindows, windows: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Rows of documents whose windows lie between consecutive ``ends``."""
    n_groups, n_links, n_pairs = known.sizes[:, windows]
    numbers, bounds = windows.tolist(), ends.tolist()
    texts = (b"".join(map(known.texts.__getitem__, numbers[i:j])) for i, j in zip(bounds, bounds[1:]))
    digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]
    pair_starts = np.cumsum(known.sizes[2]) - known.sizes[2]
    pairs, times = (gather(v, pair_starts[windows], n_pairs) for v in (known.pairs, known.times))
    rows = np.repeat(row_of(ends), n_pairs)
    order = np.lexsort((pairs, rows))
    pairs, rows = pairs[order], rows[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(rows, prepend=-1))
    times = np.add.reduceat(times[order], new) if len(new) else times
    offsets = pa.array(np.searchsorted(rows[new], np.arange(len(ends))), pa.int32())
    sums = [pa.array(sum_rows(sizes, ends)) for sizes in (n_groups, n_links)]
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (pairs[new], times)]
    columns = [doc_ids, pa.array(n_a), pa.array(n_b), *sums, pa.array(digests, pa.string()), *lists]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])


@dataclass
class PairCounts:
    """Files of sorted pairs, by their first pair, with the documents that hold each."""

    files: list[tuple[int, int, str]]

    def look_up(self, pairs: np.ndarray, maps: dict) -> tuple[np.ndarray, np.ndarray]:
        """Documents of each pair, and whether no other pair of its first id has more.

        ``pairs`` are sorted, distinct and all known; ``maps`` keeps files open.
        """
        values = np.zeros(len(pairs), np.int64)
        ends = np.searchsorted(pairs, [first for first, _, _ in self.files] + [np.iinfo(np.int64).max])
        for (_, n, path), start, end in zip(self.files, ends, ends[1:]):
            if start < end:
                if path not in maps:
                    maps[path] = np.memmap(path, np.int64, "r", shape=(2, n))
                known, stored_values = maps[path]
                values[start:end] = stored_values[np.searchsorted(known, pairs[start:end])]
        return values >> 1, values & 1


def count_pairs(aligned: DataFrame, second_size: int, folder: str) -> PairCounts:
    """Count in how many rows of ``aligned`` each pair is linked, and store the sorted counts.

    There are at most as many pairs as the product of both vocabularies. The
    folder must be one that all workers mount. Only file names reach the driver.
    """
    target = mounted_path(folder)
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / second_size)))
    valued = counts.select("pair", (F.col("documents") * 2 + (F.col("documents") == most).cast("int")).alias("value"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("pair", pa.int64()), ("value", pa.int64())]))
        if table.num_rows:
            os.makedirs(target, exist_ok=True)
            path = f"{target}/{TaskContext.get().partitionId()}-{TaskContext.get().taskAttemptId()}.bin"
            np.stack([column.to_numpy() for column in table.columns]).tofile(path)
            row = [[table.column("pair")[0].as_py()], [table.num_rows], [path]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["first", "n", "path"])

    ordered = valued.repartitionByRange("pair").sortWithinPartitions("pair")
    files = ordered.mapInArrow(write, "first long, n long, path string").collect()
    return PairCounts(sorted(map(tuple, files)))


def with_counts(aligned: DataFrame, counts: PairCounts) -> DataFrame:
    """Replace the pairs of ``aligned`` by ``n_best`` and ``count_sum``.

    Both go over all links of a document: how many are the most common ones of
    their first id, and the sum of the documents that hold each link's pair.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict = {}
        for batch in batches:
            lists = batch.column("pairs")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            distinct, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            documents, best = counts.look_up(distinct, maps)
            times = batch.column("times").flatten().to_numpy()
            sums = [pa.array(sum_rows(times * v[place], offsets - offsets[0])) for v in (best, documents)]
            names = [field.split()[0] for field in COUNTED.split(", ")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], *sums], names)

    return aligned.mapInArrow(add, COUNTED)


def align_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align byte-level tokens and pieces of every document of ``documents``."""
    folder = fresh_output_dir(spark, "alignment")
    byte_file, piece_file = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = stored(align_tokens(read_table(spark, tables_dir, "documents"), byte_file, piece_file), f"{folder}/aligned")
    pieces = len(PieceEncoder(piece_file).vocabulary.lengths)
    return with_counts(aligned, count_pairs(aligned, pieces, f"{folder}/counts"))
