"""Small tables that are replaced as a whole, as numbered Parquet folders.

Readers take the highest finished version, so an interrupted write leaves the
version before it in place.
"""

from __future__ import annotations

import re
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_VERSION = re.compile(r"/snapshot_version=(\d+)/")


# Partition column of the stored layout; stored tables must not use this name.
VERSION_COLUMN = "snapshot_version"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # no folder yet, or one without any committed file


class Snapshots:
    """Numbered full versions of a table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest_version(self, below: int | None = None) -> int:
        """Highest version (at most ``below`` if given); 0 when there is none.

        Versions come from the file listing of the table, not from its data. One
        without the marker that its write leaves last is unfinished and ignored.
        """
        stored = _read_or_none(self.spark, self.root)
        if stored is None:
            return 0
        versions = {
            int(m.group(1)) for m in map(_VERSION.search, stored.inputFiles()) if m is not None
        }
        if below is not None:
            versions = {v for v in versions if v <= below}
        return next((v for v in sorted(versions, reverse=True) if self._committed(v)), 0)

    def _committed(self, version: int) -> bool:
        context = self.spark.sparkContext
        marker = context._jvm.org.apache.hadoop.fs.Path(
            f"{self.root}/{VERSION_COLUMN}={version}/_SUCCESS"
        )
        return marker.getFileSystem(context._jsc.hadoopConfiguration()).exists(marker)

    def read(self, version: int) -> DataFrame:
        stored = self.spark.read.parquet(self.root)
        return stored.where(F.col(VERSION_COLUMN) == version).drop(VERSION_COLUMN)

    def latest(self) -> DataFrame | None:
        version = self.latest_version()
        return self.read(version) if version else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{VERSION_COLUMN}={version}")
