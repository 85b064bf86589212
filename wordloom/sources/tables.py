"""Reading the input tables and choosing where jobs write.

Tables are Parquet files named ``<table>.parquet`` inside a tables folder that
the caller passes in. Jobs that write files (exports, round trips, state of
incremental jobs) write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``).

    Raises if the session names none: writing to a machine-local folder would
    lose data when an executor or the driver moves.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return configured.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/wordloom/{job}/{uuid.uuid4().hex}"


def mounted_path(folder: str) -> str:
    """A shared folder as the path under which workers open its files."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder} is not a mounted folder; name one that all workers can open")
    return path
