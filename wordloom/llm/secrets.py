"""Secrets in texts: fixed patterns, and long strings that look random.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. Other long strings are compared by two Markov models of
neighbouring characters, one of random strings and one of ordinary
identifiers: a string is a secret if its log-likelihood ratio is high enough.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.byte_tables import byte_table, code_at
from wordloom.sources.tables import read_table

ASSIGN = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Kinds of spans in the order that breaks ties; the last is what the models add.
KINDS = ("assign", "access", "hex", "random")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the models judge.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"

#: Most labelled strings of each class that the models learn from.
SAMPLES = 20_000
#: Least log-likelihood ratio of a secret, in bits per pair of characters.
LEAST_BITS = 1.0
#: Weight, in pairs, of how common a character is against what was seen after another one.
PRIOR = 8
#: The table of ratios holds eighths of a bit around this middle.
MIDDLE, STEPS = 64, 8

#: Stands between parts of a text; one in the text itself is read as another control character.
CUT = "\x01"


def found_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """Matches of a pattern that pass ``keep``, as an array of ``start, kind, end`` (code points)."""
    parts = F.split(F.regexp_replace(F.translate(text, CUT, "\x02"), pattern, f"{CUT}$0{CUT}"), CUT)
    no_spans = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        more = F.when(state["match"] & keep(part), F.concat(state["spans"], F.array(span)))
        return F.struct(
            end.alias("at"), (~state["match"]).alias("match"), more.otherwise(state["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), no_spans.alias("spans"))
    return F.aggregate(parts, start, step, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of the three fixed patterns, by start and then kind."""
    return F.array_sort(
        F.concat(
            found_spans(text, ASSIGN, 0, lambda part: F.length(F.regexp_extract(part, ASSIGN, 2)) >= 8),
            found_spans(text, ACCESS, 1, lambda part: F.lit(True)),
            found_spans(text, HEX, 2, lambda part: F.lit(True)),
        )
    )


def pair_counts(strings: DataFrame) -> dict[int, int]:
    """Neighbouring characters in the column ``value``, by 128 * first + second (16,384 at most)."""
    value = F.col("value").cast("binary")
    places = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = strings.where(F.length("value") > 1).select(value.alias("value"), places.alias("i"))
    pair = code_at(F.col("value"), F.col("i")) * 128 + code_at(F.col("value"), F.col("i") + 1)
    return {row.pair: row["count"] for row in pairs.groupBy(pair.alias("pair")).count().collect()}


def ratio_table(random: dict[int, int], ordinary: dict[int, int]) -> list[int]:
    """Log-likelihood ratio of each character given the one before it, as table entries.

    Rare pairs lean on how common the second character is in the same class.
    Without samples of either class every ratio is 0, so nothing is a secret.
    """
    if not random or not ordinary:
        return [MIDDLE] * 128 * 128
    shares = []
    for model in (random, ordinary):
        counts = np.zeros((128, 128))
        counts.flat[list(model)] = list(model.values())
        alone = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * 128)
        shares.append((counts + PRIOR * alone) / (counts.sum(axis=1, keepdims=True) + PRIOR))
    bits = np.log2(shares[0] / shares[1])
    return np.clip(np.rint(MIDDLE + STEPS * bits), 1, 127).astype(int).ravel().tolist()


def train_models(docs: DataFrame) -> list[int]:
    """Ratio table learnt from the strings of ``docs`` (``text``).

    Values that the fixed patterns find are samples of random strings; long
    strings in texts without such a value are samples of ordinary identifiers.
    Each class uses the ``SAMPLES`` distinct strings with the smallest hashes.
    """
    text = F.col("text")
    is_secret = text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}")
    assigned = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    plain = F.regexp_extract_all(text, F.lit(f"{ACCESS}|{HEX}"), F.lit(0))
    long_strings = F.regexp_extract_all(text, F.lit(LONG_STRING), F.lit(0))
    labelled = docs.select(
        is_secret.alias("random"),
        F.explode(F.when(is_secret, F.concat(assigned, plain)).otherwise(long_strings)).alias("value"),
    ).where(F.length("value") >= 8)
    distinct = labelled.distinct()

    def sample(random: bool) -> DataFrame:
        chosen = distinct.where(F.col("random") == random).select("value")
        return chosen.orderBy(F.xxhash64("value"), "value").limit(SAMPLES)

    return ratio_table(pair_counts(sample(True)), pair_counts(sample(False)))


def looks_random(value: Column, table: list[int]) -> Column:
    """Whether a string's ratio exceeds ``LEAST_BITS`` for each of its pairs on average."""
    data, ratios = value.cast("binary"), byte_table(table)
    pair = lambda i: code_at(data, i) * 128 + code_at(data, i + 1) + 1
    places = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + code_at(ratios, pair(i)) - MIDDLE)
    return total > LEAST_BITS * STEPS * (F.length(value) - 1)


def find_secrets(docs: DataFrame, table: list[int]) -> DataFrame:
    """Each row of ``docs`` (with ``text``) as ``row``, its ``base_spans`` and ``secret_spans``.

    Spans are ``start, kind, end`` in code points, the end exclusive. Secret
    spans are the base ones and those random strings that touch none of them.
    A null or empty text has none; repeated rows are scanned alike.
    """
    text = F.coalesce("row.text", F.lit(""))
    added = found_spans(text, LONG_STRING, 3, lambda part: looks_random(part, table))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    spans = rows.withColumns({"base_spans": base_spans(text), "secret_spans": added})
    apart = F.filter(
        "secret_spans",
        lambda new: ~F.exists("base_spans", lambda old: (old.start < new.end) & (new.start < old.end)),
    )
    return spans.withColumn("secret_spans", F.array_sort(F.concat("base_spans", apart)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    name = lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start.cast("string"), s.end.cast("string"))
    return F.concat_ws(",", F.transform(spans, name))


def redact_secrets(docs: DataFrame, table: list[int]) -> DataFrame:
    """Replace every secret in the column ``text`` by ``[SECRET]``; the columns stay as they were."""
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span.start - state["at"], F.lit(0)))
        mark = F.when(span.start >= state["at"], F.lit("[SECRET]")).otherwise("")
        return F.struct(
            F.greatest(span.end, state["at"]).alias("at"), F.concat(state["out"], gap, mark).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, step, rest)).otherwise(text)
    columns = [clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return find_secrets(docs, table).select(columns)


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``: counts, digest of the base spans, all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_models(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"),
    )
