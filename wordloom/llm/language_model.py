"""Scores of texts under an n-gram language model of word pairs.

The model is an interpolated Kneser-Ney bigram model with three discounts. Its
counts are summed by Spark and stored as files of sorted 64-bit hashes with
their counts, cut into ranges of the hash. Workers map these files into memory
and look up the distinct pairs of many texts at once, in sorted order, so they
read only the pages they need. The folder must be one that all workers mount.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.ragged import mix, text_slices, words_of
from wordloom.sources.tables import fresh_output_dir, mounted_path, read_table

#: Stand-ins for the end of a text (a token) and its start (only a context).
END, START = np.uint64(1), np.uint64(2)
#: Distinct pairs that a task gathers before it passes their counts on.
PAIRS_IN_MEMORY = 4_000_000
#: What is known of each word: its tokens; the pairs it ends; the tokens after
#: it, and the pairs it begins that were seen once, twice, and more often.
WORD_STATS = 6

PAIRS = "shard int, contexts binary, runs binary, words binary, counts binary"
WORDS = "shard int, words binary, stats binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the token before each, and each text's first token.

    Tokens are the words in lower case (A to Z only) and then one end.
    """
    codes, words, offsets = words_of(pc.ascii_lower(texts))
    hashed = pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)
    hashed = hashed[codes] if len(codes) else np.zeros(0, np.uint64)
    tokens = np.insert(hashed, offsets[1:], END)
    starts = offsets[:-1] + np.arange(len(texts))
    before = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
    before[starts] = START
    return tokens, before, starts


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(contexts, 1) + words)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of the hash, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def packed(numbers: np.ndarray) -> bytes:
    """Bytes of ``numbers``, all lowest ones first: numbers that are small or in order so compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of :func:`packed` in one row."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def sum_pairs(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, contexts, words and summed counts of the distinct pairs, by key."""
    keys = pair_keys(contexts, words)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    total = np.add.reduceat(counts[order], first) if len(first) else counts
    return keys[first], contexts[order[first]], words[order[first]], total


def write_arrays(path: str, *arrays: np.ndarray) -> None:
    """Write arrays one after another; another attempt of the task writes the same bytes."""
    own = f"{path}.{TaskContext.get().taskAttemptId()}"
    with open(own, "wb") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data)
    os.replace(own, path)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Amounts taken from counts of 0, 1, 2 and more, given how many counts are 1 to 4."""
    share = n1 / max(1, n1 + 2 * n2)
    steps = [(1, n1, n2), (2, n2, n3), (3, n3, n4)]
    taken = [k - (k + 1) * share * after / own if own else k / 2 for k, own, after in steps]
    return np.array([0.0, *np.clip(taken, 0, [1, 2, 3])])


@dataclass
class PairModel:
    """A trained model: its folder, its number of files and the sums over all of it."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Probability that all words share equally once counts are discounted.
    rest: float

    def _look_up(self, kind: str, keys: np.ndarray, columns: int, dtype: type) -> np.ndarray:
        """Values of sorted distinct keys from the mapped files; 0 where a key is missing."""
        values = np.zeros((columns, len(keys)), dtype)
        ends = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        width = 8 + columns * np.dtype(dtype).itemsize
        for shard in np.flatnonzero(np.diff(ends)):
            path = f"{self.folder}/{kind}-{shard}.bin"
            if not os.path.exists(path):
                continue
            n = os.path.getsize(path) // width
            known = np.memmap(path, np.uint64, "r", shape=n)
            stored = np.memmap(path, dtype, "r", offset=8 * n, shape=(columns, n))
            wanted = keys[ends[shard] : ends[shard + 1]]
            place = np.minimum(np.searchsorted(known, wanted), n - 1)
            found = known[place] == wanted
            values[:, ends[shard] : ends[shard + 1]] = np.where(found, stored[:, place], 0)
        return values

    def log_probabilities(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token after the one before it."""
        distinct, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        stats = self._look_up("words", distinct, WORD_STATS, np.int64)
        token, context = np.split(place, 2)
        count, endings = stats[0], stats[1]
        alone = np.maximum(endings - self.word_discounts[np.minimum(endings, 3)], 0) / max(1, self.pairs)
        alone += self.rest / (self.words + 1)
        keys, place = np.unique(pair_keys(before, tokens), return_inverse=True)
        seen = self._look_up("pairs", keys, 1, np.uint32)[0].astype(np.int64)[place]
        after = stats[2, context]
        freed = self.pair_discounts[1:] @ stats[3:]
        kept = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3)], 0)
        paired = (kept + freed[context] * alone[token]) / np.maximum(after, 1)
        return count[token], np.log10(np.where(after > 0, paired, alone[token]))


def train(docs: DataFrame, folder: str) -> PairModel:
    """Count the word pairs of all texts of ``docs`` (``text``) and store the model in ``folder``.

    A null text counts as an empty one, which is a single end. The model has
    one pair of files for each shuffle partition of the session. Only sums over
    whole files reach the driver.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = mounted_path(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, contexts, words, counts = sum_pairs(*map(np.concatenate, zip(*held)))
            held.clear()
            ends = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
            for shard in np.flatnonzero(np.diff(ends)):
                own = slice(ends[shard], ends[shard + 1])
                order = np.argsort(contexts[own])
                context, runs = np.unique(contexts[own], return_counts=True)
                parts = (context, runs.astype(np.uint32), words[own][order], counts[own][order].astype(np.uint32))
                columns = [pa.array([shard], pa.int32()), *(pa.array([packed(p)]) for p in parts)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PAIRS.split(", ")])

        for batch in text_slices(batches):
            tokens, before, _ = tokens_of(batch.column("text"))
            held.append(sum_pairs(before, tokens, np.ones(len(tokens), np.int64))[1:])
            if sum(len(h[0]) for h in held) >= PAIRS_IN_MEMORY:
                yield from flush()
        if held:
            yield from flush()

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([unpacked(d, kind) for d in rows.column(name).to_pylist()])
        contexts = np.repeat(column("contexts", np.uint64), column("runs", np.uint32))
        keys, contexts, words, counts = sum_pairs(
            contexts, column("words", np.uint64), column("counts", np.uint32).astype(np.int64)
        )
        os.makedirs(target, exist_ok=True)
        write_arrays(f"{target}/pairs-{key[0]}.bin", keys, np.minimum(counts, 2**32 - 1).astype(np.uint32))
        distinct, place = np.unique(np.concatenate([words, contexts]), return_inverse=True)
        word, context = np.split(place, 2)
        total = lambda place, weights: np.bincount(place, weights, len(distinct)).astype(np.int64)
        stats = [total(word, counts), total(word, None), total(context, counts)]
        stats += [total(context, np.minimum(counts, 3) == k) for k in (1, 2, 3)]
        stats = np.stack(stats)
        ends = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
        found = [
            (shard, packed(distinct[a:b]), packed(stats[:, a:b]))
            for shard, (a, b) in enumerate(zip(ends, ends[1:]))
            if a < b
        ]
        of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        found.append((-1, b"", packed(of_counts.astype(np.int64))))
        types = [pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], ["shard", "words", "stats"])

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        stats = [unpacked(s, np.int64) for s in rows.column("stats").to_pylist()]
        if key[0].as_py() < 0:
            return pa.table({"pairs": pa.array([True]), "sums": pa.array([np.sum(stats, axis=0).tolist()])})
        words = np.concatenate([unpacked(w, np.uint64) for w in rows.column("words").to_pylist()])
        stats = np.concatenate([s.reshape(WORD_STATS, -1) for s in stats], axis=1)
        order = np.argsort(words)
        words = words[order]
        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        stats = np.add.reduceat(stats[:, order], first, axis=1)
        write_arrays(f"{target}/words-{key[0]}.bin", words[first], stats)
        of_endings = np.bincount(np.minimum(stats[1], 5), minlength=6)[1:5]
        sums = [stats[0].sum(), (stats[0] > 0).sum(), stats[1].sum(), *of_endings]
        return pa.table({"pairs": pa.array([False]), "sums": pa.array([[int(s) for s in sums]])})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    pairs = texts.mapInArrow(count, PAIRS).groupBy("shard").applyInArrow(merge, WORDS)
    summed = pairs.groupBy("shard").applyInArrow(store, "pairs boolean, sums array<long>").collect()
    of_counts = np.sum([np.zeros(4, int), *(r.sums for r in summed if r.pairs)], axis=0)
    tokens, words, n_pairs, *of_endings = np.sum(
        [np.zeros(7, int), *(r.sums for r in summed if not r.pairs)], axis=0
    ).tolist()
    of_words = discounts(*of_endings)
    more = words - of_endings[0] - of_endings[1]
    rest = of_words[1:] @ [of_endings[0], of_endings[1], more] / n_pairs if n_pairs else 1.0
    return PairModel(target, shards, tokens, words, n_pairs, discounts(*of_counts.tolist()), of_words, rest)


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """Log10 probability of each text of ``docs`` (``doc_id``, ``text``) and of its single tokens.

    ``score`` is the model's; ``base_score`` takes each token alone, with 0.1
    added to every count. Perplexity is ``10 ** (-score / n_tokens)``. A null
    text is an empty one; repeated rows are scored alike; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, before, starts = tokens_of(batch.column("text"))
            count, found = model.log_probabilities(tokens, before)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            columns = [
                np.diff([*starts, len(tokens)]),
                np.add.reduceat((count > 0).astype(np.int64), starts),
                np.add.reduceat(base, starts),
                np.add.reduceat(found, starts),
            ]
            names = [field.split()[0] for field in SCORES.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, SCORES)


def held_out() -> Column:
    """Every tenth document by the checksum of its id; a missing id counts as held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents`` by a model of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), fresh_output_dir(spark, "language_model"))
    scores = score(docs, model).withColumn("held_out", held_out())
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
