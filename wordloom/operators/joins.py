"""Join helpers.

A side is broadcast only when its size has been checked. The check reads at
most ``max_rows + 1`` rows of the side, so it is cheap for a small table and
stops early for a large one; a side above the bound joins by shuffle, where
adaptive execution may still pick a broadcast or split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as is."""
    return F.broadcast(df) if fits(df, max_rows) else df
