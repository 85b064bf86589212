"""Quality rules: drop documents whose characters and words are unlike their language.

Two histograms describe a document: the classes of its characters and its most
common words (everything else in one bin). Their references are those of each
language, averaged over all its documents. A document is rejected if a histogram
is too far from the reference by Jensen-Shannon distance. Short documents give
noisy histograms, so each test has a least length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.llm.ragged import mix, row_of, sum_rows, text_slices, words_of
from wordloom.sources.tables import read_table

#: Character classes of words; what no pattern matches is the last class.
CLASSES = (
    r"[a-z]",
    r"[A-Z]",
    r"[0-9]",
    r"[.,;:!?'\"()-]",
    r"[#*$%&|<>]",
    r"[!-/:-@\[-`{-~]",
    r"\p{L}",
)
#: Bytes of text measured in one step. The arrays of its words take many times as much memory.
SLICE_BYTES = 4 << 20
#: Most common words of a language that make its word histogram.
COMMON_WORDS = 40
#: What each document adds to its language's histograms, whatever its length.
DOCUMENT_WEIGHT = 1_000_000
#: Languages of fewer documents have no reference: a few texts do not tell what is usual.
LEAST_DOCUMENTS = 20
#: Largest distances, and the words a document needs for each test.
CHAR_DISTANCE, CHAR_WORDS = 0.32, 50
WORD_DISTANCE, WORD_WORDS = 0.34, 100

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, char_distance double, word_distance double"
)


@dataclass
class Measured:
    """Counts of one batch of texts, with one element or row per text."""

    codes: np.ndarray
    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Measured:
        return cls(*words_of(texts))

    def char_classes(self) -> np.ndarray:
        """Characters of each class in each text's words."""
        left = pc.utf8_length(self.words).to_numpy(zero_copy_only=False).astype(np.int64)
        columns = []
        seen = self.words
        for pattern in CLASSES:
            shorter = pc.replace_substring_regex(seen, pattern, "")
            rest = pc.utf8_length(shorter).to_numpy(zero_copy_only=False).astype(np.int64)
            columns.append(left - rest)
            seen, left = shorter, rest
        columns.append(left)
        return np.stack([sum_rows(c[self.codes], self.offsets) for c in columns], axis=1)

    def repeated_words(self) -> np.ndarray:
        """Words of each text that lie in a window of three words found there twice or more."""
        codes, rows = self.codes.astype(np.uint64), row_of(self.offsets)
        covered = np.zeros(len(codes) + 2, bool)
        if len(codes) >= 3:
            first = np.flatnonzero(rows[:-2] == rows[2:])
            key = mix(mix(mix(codes[first]) + codes[first + 1]) + codes[first + 2], rows[first])
            first = first[np.argsort(key)]
            same = rows[first[1:]] == rows[first[:-1]]
            for k in range(3):
                same &= codes[first[1:] + k] == codes[first[:-1] + k]
            repeated = np.concatenate([first[1:][same], first[:-1][same]])
            for k in range(3):
                covered[repeated + k] = True
        return sum_rows(covered[: len(codes)].astype(np.int64), self.offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    full = pc.match_substring_regex(lines.dictionary, r"[^\x09-\x0d ]").to_numpy(zero_copy_only=False)
    key = row_of(offsets) * len(full) + codes
    again = np.ones(len(codes), np.int64)
    again[np.unique(key, return_index=True)[1]] = 0
    return sum_rows(again * full[codes], offsets)


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row to a reference; 0 for empty rows."""
    p = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=-1, keepdims=True), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    distance = np.sqrt(np.clip((left + right) / 2, 0, 1))
    return np.where(counts.sum(axis=-1) > 0, distance, 0.0)


@dataclass
class Reference:
    """Histograms of a language: characters by class; common words, then all others."""

    classes: np.ndarray
    words: list[str]
    counts: np.ndarray

    @classmethod
    def of(cls, names: dict[str, int]) -> Reference:
        common = {name: n for name, n in sorted(names.items()) if " " not in name}
        other = names.get("all words", 0) - sum(common.values())
        classes = [names.get(f"class {k}", 0) for k in range(len(CLASSES) + 1)]
        return cls(np.array(classes), list(common), np.array([*common.values(), other]))


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """Histograms of every frequent language, averaged over all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            measured = Measured.of(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            lang_of = langs.indices.to_numpy(zero_copy_only=False)
            classes = measured.char_classes()
            classes = classes * (DOCUMENT_WEIGHT / np.maximum(classes.sum(axis=1, keepdims=True), 1))
            rows, sizes = row_of(measured.offsets), np.diff(measured.offsets)
            key = lang_of[rows].astype(np.int64) * len(measured.words) + measured.codes
            key, place = np.unique(key, return_inverse=True)
            n = np.bincount(place, DOCUMENT_WEIGHT / sizes[rows], len(key)).astype(np.int64)
            words = measured.words.take(pa.array(key % max(1, len(measured.words))))
            parts = [(langs.dictionary.take(pa.array(key // max(1, len(measured.words)))), words, n)]
            for k in range(classes.shape[1]):  # a name with a space is no word
                sums = np.bincount(lang_of, classes[:, k], len(langs.dictionary)).astype(np.int64)
                parts.append((langs.dictionary, pa.array([f"class {k}"] * len(sums)), sums))
            words_in = np.bincount(lang_of, DOCUMENT_WEIGHT * (sizes > 0), len(langs.dictionary))
            name = pa.array(["all words"] * len(words_in))
            parts.append((langs.dictionary, name, words_in.astype(np.int64)))
            for lang, name, counts in parts:
                columns = [lang.cast(pa.string()), name.cast(pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "name", "n"])

    known = frequent_languages(docs)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), "lang")
    counts = texts.where(F.col("lang").isin(known)).mapInArrow(count, "lang string, name string, n long")
    counts = counts.groupBy("lang", "name").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", F.col("name").contains(" ")).orderBy(F.desc("n"), "name")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(f"place <= {COMMON_WORDS}")
    found: dict[str, dict] = {lang: {} for lang in known}
    for row in top.collect():
        found[row.lang][row.name] = row.n
    return {lang: Reference.of(names) for lang, names in found.items()}


def frequent_languages(docs: DataFrame) -> list[str]:
    """Languages that have at least ``LEAST_DOCUMENTS`` documents, however many others there are."""
    counts = docs.where("lang is not null").groupBy("lang").count()
    return sorted(row.lang for row in counts.where(F.col("count") >= LEAST_DOCUMENTS).collect())


def measure(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """Each row of ``docs`` (with ``text`` and ``lang``) as ``row``, the text's counts and distances.

    A document that names no language takes the nearest reference. The distances
    are 0 for a language without a reference, as no other can judge it. A null
    text counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            texts = batch.column("text")
            measured = Measured.of(texts)
            chars = pc.utf8_length(measured.words).to_numpy(zero_copy_only=False).astype(np.int64)
            values = [
                np.diff(measured.offsets),
                sum_rows(chars[measured.codes], measured.offsets),
                pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
                repeated_lines(texts),
                measured.repeated_words(),
                *distances(measured, batch.column("lang"), references),
            ]
            kinds = [*[pa.int64()] * 5, *[pa.float64()] * 2]
            columns = [pa.array(v).cast(k) for v, k in zip(values, kinds)]
            names = [field.split()[0] for field in MEASURES.split(",")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *names])

    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text, "lang")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(MEASURES)])
    return rows.mapInArrow(run, schema)


def distances(
    measured: Measured, langs: pa.Array, references: dict[str, Reference]
) -> tuple[np.ndarray, np.ndarray]:
    """Character and word distance of each text to its language's reference."""
    classes, rows = measured.char_classes(), row_of(measured.offsets)
    own = pc.index_in(langs, pa.array(list(references), pa.string()))
    own = pc.fill_null(own, -1).to_numpy(zero_copy_only=False)
    unnamed = langs.is_null().to_numpy(zero_copy_only=False)
    found, nearest = np.zeros((2, len(langs))), np.full(len(langs), np.inf)
    for k, reference in enumerate(references.values()):
        judged = (own == k) | unnamed
        if not judged.any():
            continue
        place = pc.index_in(measured.words, pa.array(reference.words, measured.words.type))
        place = pc.fill_null(place, len(reference.words)).to_numpy(zero_copy_only=False)
        bins, inside = len(reference.words) + 1, judged[rows]
        key = (np.cumsum(judged) - 1)[rows[inside]] * bins + place[measured.codes[inside]]
        words = np.bincount(key, minlength=judged.sum() * bins).reshape(-1, bins)
        both = np.stack([js_distance(classes[judged], reference.classes), js_distance(words, reference.counts)])
        nearer = both.sum(axis=0) < nearest[judged]
        texts = np.flatnonzero(judged)[nearer]
        found[:, texts], nearest[texts] = both[:, nearer], both.sum(axis=0)[nearer]
    return found[0], found[1]


def judge(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    The base rule fails a document of fewer than 50 words, or with more than
    half of its words in repeated three-word windows. Of the others, those that
    are long enough for a test and too far from their language are not kept.
    """
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * 50
    strange = (F.col("n_words") >= CHAR_WORDS) & (F.col("char_distance") > CHAR_DISTANCE)
    strange |= (F.col("n_words") >= WORD_WORDS) & (F.col("word_distance") > WORD_DISTANCE)
    failed = (F.col("n_words") < 50) | repeats
    return measures.withColumns({"base_failed": failed, "kept": ~(failed | strange)})


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that pass the rules, judged by the references of their own languages.

    Repeated rows are judged alike, and all columns stay as they are.
    """
    return judge(measure(docs, language_references(docs))).where("kept").select("row.*")


def judge_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge(measure(docs, language_references(docs)))
    return judged.select("row.doc_id", *(c for c in judged.columns if c != "row"))
