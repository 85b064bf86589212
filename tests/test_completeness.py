"""Rows that must not get lost or changed: odd line ends, old files, unfinished versions, extreme sums."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scratch import local_output_dir
from wordloom.operators import tabular
from wordloom.sources import csv_records, files
from wordloom.sources.stored import Snapshots


def test_written_lines_with_cr_come_back_unchanged(spark):
    out = local_output_dir(spark, "cr_lines")
    lines = spark.createDataFrame([(1, 1, "one\r"), (1, 2, "tw\ro"), (1, 3, "")], "k long, n long, v string")
    files.write_text_per_key(lines, out, "k", "n", "v")
    back = files.scan_numbered_lines(spark, out, "k", line_end="\n").orderBy("seq")
    assert [tuple(r) for r in back.collect()] == [(1, 1, "one\r"), (1, 2, "tw\ro"), (1, 3, "")]


def test_numbered_scan_survives_a_change_of_parallelism(spark):
    out = local_output_dir(spark, "many_lines")
    spark.range(200_000).select(F.format_string("line %d", "id").alias("value")).coalesce(1).write.text(out)
    option = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(option, "4")
        numbered = files.scan_numbered_lines(spark, out)
        spark.conf.set(option, "64")
        assert numbered.count() == 200_000
        assert numbered.where("value != concat('line ', seq - 1)").count() == 0
    finally:
        spark.conf.unset(option)


def test_csv_keeps_control_characters(spark):
    out = local_output_dir(spark, "control_csv")
    words = ["a\rb", "\tc\x0b", "", None, 'q"\r,']
    files.write_csv(spark.createDataFrame([(w,) for w in words], "word string"), out)
    assert {r.word for r in files.read_csv(spark, out, "word string").collect()} == set(words)


def test_long_quoted_fields_parse(spark):
    word = "x" * 200_000
    exports = spark.createDataFrame([(1, 2, f'"{word}",7')], "export_id long, line_no long, raw string")
    row = csv_records.typed_records(exports).first()
    assert (row.word, row["count"], row.reason) == (word, 7, None)
    assert csv_records.untyped_records(exports).first()._c0 == word


def test_unfinished_version_is_ignored(spark):
    out = local_output_dir(spark, "versions")
    table = Snapshots(spark, out)
    assert table.latest_version() == 0
    table.write(spark.range(5), 1)
    table.write(spark.range(9), 2)
    os.rename(f"{out}/snapshot_version=2/_SUCCESS", f"{out}/snapshot_version=2/_moved")
    assert table.latest_version() == 1 and table.latest().count() == 5


def test_tiny_and_huge_amounts_sum(spark):
    rows = [("a", 1e-7), ("a", 2e-7), ("b", 1e33), ("b", 1e33), ("c", None)]
    facts = spark.createDataFrame(rows, "category string, amount double")
    summary = tabular.group_summary(facts, "category", sums=["amount"], means=["amount"])
    found = {r.category: (r.sum_amount, r.avg_amount) for r in summary.collect()}
    assert abs(found["a"][0] - 3e-7) < 1e-20 and found["b"] == (2e33, 1e33) and found["c"] == (None, None)
