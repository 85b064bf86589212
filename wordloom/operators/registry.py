"""The corpus file registry: normalised paths, merged re-registrations.

A file can be registered more than once (same path, later ``created_at``,
new ``file_id``), and paths arrive with stray white space, backslashes or an
upper-case ``.TXT``. The registry keeps one row per normalised path; the
latest registration wins (ties to the larger ``file_id``).

Merging is associative: a registry row is the aggregate state of its path
(winner, all ids, first seen), and a batch of raw registrations is turned into
the same state form, so merging batches one by one into the stored registry
gives the same table as merging them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.tokenize import WHITESPACE

REGISTRY_COLUMNS = (
    "path", "file_id", "kind", "lang", "declared_bytes", "created_at", "all_ids", "first_seen",
)


def normalize_path(path: Column | str) -> Column:
    """Trim white space, use '/' separators and a lower-case final '.txt'."""
    c = F.col(path) if isinstance(path, str) else path
    trimmed = F.regexp_replace(c, f"^{WHITESPACE}|{WHITESPACE}$", "")
    slashed = F.regexp_replace(trimmed, r"\\", "/")
    return F.regexp_replace(slashed, r"\.TXT$", ".txt")


def normalize_lang(lang: Column | str) -> Column:
    """Language code trimmed and lower-cased (null stays null)."""
    c = F.col(lang) if isinstance(lang, str) else lang
    return F.lower(F.trim(c))


def _as_state(registrations: DataFrame) -> DataFrame:
    return registrations.select(
        normalize_path("path").alias("path"),
        F.struct(
            "created_at", "file_id", "kind",
            normalize_lang("lang").alias("lang"), "declared_bytes",
        ).alias("winner"),
        F.array("file_id").alias("all_ids"),
        F.col("created_at").alias("first_seen"),
    )


def _registry_as_state(registry: DataFrame) -> DataFrame:
    return registry.select(
        "path",
        F.struct("created_at", "file_id", "kind", "lang", "declared_bytes").alias("winner"),
        "all_ids",
        "first_seen",
    )


def merge_registry(registry: DataFrame | None, registrations: DataFrame) -> DataFrame:
    """Upsert raw registrations into a registry (None for an empty registry)."""
    states = _as_state(registrations)
    if registry is not None:
        states = _registry_as_state(registry).unionByName(states)
    merged = states.groupBy("path").agg(
        F.max("winner").alias("winner"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("all_ids")))).alias("all_ids"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select(
        "path",
        "winner.file_id",
        "winner.kind",
        "winner.lang",
        "winner.declared_bytes",
        "winner.created_at",
        "all_ids",
        "first_seen",
    )
