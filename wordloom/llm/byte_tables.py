"""Constant lookup tables inside built-in column expressions.

A table is one binary literal with a number from 0 to 127 per place, so that
higher-order functions can read any place in constant time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_at(data: Column, place: Column) -> Column:
    """The byte of a binary column at a place counted from 1 (ASCII bytes only)."""
    return F.ascii(F.substring(data, place, F.lit(1)).cast("string"))


def byte_table(values: list[int]) -> Column:
    """A table of numbers from 0 to 127 for ``code_at``."""
    return F.lit(bytes(values))
