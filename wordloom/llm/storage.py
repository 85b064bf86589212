"""Intermediate tables of jobs that run in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which also cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
