"""Stored tables: results of batches and whole versions."""

from __future__ import annotations
from wordloom.sources.stored import Snapshots
from wordloom.sources.tables import fresh_output_dir

SCHEMA = "k bigint, v string"


def test_snapshots_take_highest_version(spark):
    snaps = Snapshots(spark, fresh_output_dir(spark, "test_snap"))
    assert snaps.latest() is None
    for version in (1, 2, 10):
        snaps.write(spark.createDataFrame([(version, str(version))], SCHEMA), version)
    assert snaps.latest_version() == 10
    assert snaps.latest_version(below=9) == 2
    assert [tuple(r) for r in snaps.latest().collect()] == [(10, "10")]
