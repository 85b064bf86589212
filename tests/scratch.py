"""Output folders that tests also open with Python's file functions."""

from __future__ import annotations

from wordloom.sources.tables import fresh_output_dir


def local_output_dir(spark, name: str) -> str:
    """A fresh output folder as a plain local path (no ``file:`` scheme)."""
    return fresh_output_dir(spark, name).removeprefix("file:")
