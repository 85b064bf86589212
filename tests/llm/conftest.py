"""Helpers for tests that build their own small documents."""

from __future__ import annotations

import pytest

from wordloom.sources.tables import fresh_output_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, ids string"


@pytest.fixture
def documents(spark):
    """Build documents from ``(doc_id, text)`` pairs, with extra columns whose names clash."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, 0, "x", "y") for i, t in rows], SCHEMA)

    return build


@pytest.fixture
def folder(spark):
    return fresh_output_dir(spark, "tests")


#: Made-up texts for the tests: null, empty, blank, repeated rows, odd white space, one long word.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one two  three four\r\nfive ▁ six é é İ 日本 <|endoftext|>"),
    (4, "one two  three four\r\nfive ▁ six é é İ 日本 <|endoftext|>"),
    (5, "x" * 30_000),
    (6, "the same words again and again " * 3000),
    (None, "no id"),
]


@pytest.fixture
def odd_rows():
    return ODD_ROWS
