"""Sinks and scans: lossless CSV, listing layout and order, per-file text export."""

from __future__ import annotations

import csv
import glob
import io
import os

from pyspark.sql import functions as F

from scratch import local_output_dir
from wordloom.plans import corpus, exports, sinks
from wordloom.sources import csv_records, files
from wordloom.sources.tables import read_table

# Words made up for the test: white space, quotes, commas and the empty word.
AWKWARD_WORDS = ["\ta", "", 'x,"y', "b ", " lead", "tab\tin", "¿qué?", "line sep", "NULL"]


def test_csv_round_trip_keeps_awkward_words(spark):
    rows = [(w, i + 1) for i, w in enumerate(AWKWARD_WORDS)]
    df = spark.createDataFrame(rows, "word string, count bigint").repartition(3)
    out = local_output_dir(spark, "test_csv")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, "word string, count bigint")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert len(glob.glob(os.path.join(out, "part-*"))) >= 2


def test_ascii_export_is_ordered_with_one_header_per_part(spark, sf001):
    out = local_output_dir(spark, "test_ascii_export")
    result = sinks.ascii_word_count_export(spark, sf001, out_dir=out)
    parts = sorted(glob.glob(os.path.join(out, "counts", "part-*")))
    rows = []
    for part in parts:
        with open(part, encoding="utf-8", newline="") as fh:
            reader = list(csv.reader(fh))
        assert reader[0] == ["word", "count"]
        rows += [(w, int(c)) for w, c in reader[1:]]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert rows == [(r.word, r["count"]) for r in result.collect()]
    report = spark.read.json(os.path.join(out, "report")).first()
    assert report.distinct_words == len(rows)
    assert [t.word for t in report.top_words] == [w for w, _ in rows[:10]]


def test_listing_layout(spark, sf001):
    out = local_output_dir(spark, "test_listing")
    sinks.unicode_word_count_listing(spark, sf001, out_dir=out)
    text = "".join(
        open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "listing", "part-*")))
    )
    lines = text.split("\n")
    counts = corpus.word_count_unicode(spark, sf001)
    ordered = [f"{r.word}: {r['count']}" for r in counts.orderBy(F.desc("count"), "word").collect()]
    assert lines[0] == "Word Count Results (RDDs)"
    assert lines[1] == "=" * 40
    assert lines[2] == f"Total unique words: {len(ordered)}"
    assert lines[3] == ""
    assert lines[4 : 4 + len(ordered)] == ordered


def test_frequency_listing_reads_back_numbered(spark, sf001):
    lines = sinks.frequency_listing(spark, sf001).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert len(lines) == 54
    assert lines[4].line.startswith("dan: ")


def test_export_corpus_text_keeps_order_blank_and_space_lines(spark, odd):
    out = local_output_dir(spark, "test_export_text")
    back = sinks.export_corpus_text(spark, odd, out_dir=out)
    want = (
        corpus.corpus(spark, odd)
        .where(F.col("value").isNotNull())
        .select("file_id", "line_no", "value")
        .collect()
    )
    expected = {}
    for r in sorted(want, key=lambda r: (r.file_id, r.line_no)):
        expected.setdefault(r.file_id, []).append(r.value)
    got = {}
    for r in back.orderBy("file_id", "seq").collect():
        got.setdefault(r.file_id, []).append(r.value)
    assert got == expected
    assert any(v == "" for vs in got.values() for v in vs)


def test_scan_of_mixed_line_endings(spark, tmp_path):
    path = tmp_path / "key=1"
    path.mkdir()
    (path / "part-0.txt").write_bytes(b"a\r\n\nb\rc\n")
    back = files.scan_numbered_lines(spark, str(tmp_path), "key").orderBy("seq").collect()
    assert [(r.seq, r.value) for r in back] == [(1, "a"), (2, ""), (3, "b"), (4, "c")]


def _python_fields(line):
    """Fields of one CSV line as Python's csv module reads them."""
    return next(csv.reader(io.StringIO(line)), [])


def test_untyped_fields_match_python_csv(spark, odd):
    raw = read_table(spark, odd, "freq_exports")
    got = {(r.export_id, r.line_no): (r._c0, r._c1) for r in exports.csv_untyped(spark, odd).collect()}
    checked = 0
    for r in raw.collect():
        line = r.raw[:-1] if r.raw.endswith("\r") else r.raw
        if line == "":
            assert (r.export_id, r.line_no) not in got
            continue
        fields = _python_fields(line)
        want0 = fields[0] if fields else None
        want1 = fields[1] if len(fields) > 1 else None
        c0, c1 = got[(r.export_id, r.line_no)]
        # An empty unquoted field reads as null, Python gives ''.
        assert (c0 or "") == (want0 or "")
        assert (c1 or "") == (want1 or "")
        checked += 1
    assert checked > 500


def test_typed_records_reasons(spark):
    # Lines made up for the test: one per rule of the typed reader.
    lines = [
        (1, 1, "word,count"),
        (1, 2, "sol,12\r"),
        (1, 3, '"x,""y",3'),
        (1, 4, ",5"),
        (1, 5, "a,-1"),
        (1, 6, "a,1,1"),
        (1, 7, '"open,4'),
        (1, 8, "b,2147483648"),
        (1, 9, "c,007"),
        (1, 10, ""),
        (2, 2, "word,count"),
    ]
    df = spark.createDataFrame(lines, "export_id bigint, line_no bigint, raw string")
    valid, quarantine = csv_records.split_valid(csv_records.typed_records(df))
    assert sorted(map(tuple, valid.collect())) == [
        (1, 2, "sol", 12),
        (1, 3, 'x,"y', 3),
        (1, 9, "c", 7),
    ]
    reasons = {(r.line_no, r.reason) for r in quarantine.where(F.col("export_id") == 1).collect()}
    assert reasons == {
        (4, "empty_word"),
        (5, "bad_count"),
        (6, "field_count"),
        (7, "field_count"),
        (8, "bad_count"),
    }
    assert quarantine.where(F.col("export_id") == 2).first().reason == "bad_count"


def test_word_count_of_text_files_matches_python(spark, tmp_path):
    # Text made up for the test, with CRLF, CR and LF endings and a blank line.
    text = "Él está aquí.\r\nÉl, él!\rdon't stop\n\nSOL sol\n"
    (tmp_path / "a.txt").write_text(text, encoding="utf-8")
    (tmp_path / "b.txt").write_text("sol y luna\n", encoding="utf-8")
    got = dict(
        (r.word, r["count"]) for r in corpus.word_count_text_files(spark, str(tmp_path)).collect()
    )
    assert got == {"él": 3, "está": 1, "aquí": 1, "don t": 1, "stop": 1, "sol": 3, "y": 1, "luna": 1}
    ascii_counts = corpus.word_count_text_files(spark, str(tmp_path / "a.txt"), "ascii")
    assert dict(map(tuple, ascii_counts.collect())) == {
        "l": 3, "est": 1, "aqu": 1, "dont": 1, "stop": 1, "sol": 2,
    }


def test_numbered_scan_across_many_splits(spark, tmp_path):
    # Lines made up for the test; small splits force one file over many tasks.
    lines = [f"line {i} " + "x" * (i % 50) for i in range(60_000)]
    folder = tmp_path / "key=7"
    folder.mkdir()
    (folder / "part-00000.txt").write_text("\n".join(lines[:30_000]) + "\n", encoding="utf-8")
    (folder / "part-00001.txt").write_text("\n".join(lines[30_000:]) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        scanned = files.scan_numbered_lines(spark, str(tmp_path), "key")
        tasks = spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count()
        assert tasks > 4
        got = [(r.seq, r.value) for r in scanned.orderBy("seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines, start=1))


def test_single_file_csv_keeps_every_row_in_order(spark, sf001):
    counts = corpus.word_count_unicode(spark, sf001).repartition(7)
    out = local_output_dir(spark, "test_single_csv")
    ordered = counts.orderBy(F.desc("count"), F.asc("word"))
    files.write_csv(ordered, out, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8", newline="") as fh:
        rows = [(w, int(c)) for w, c in list(csv.reader(fh))[1:]]
    assert rows == [(r.word, r["count"]) for r in ordered.collect()]


def test_ingest_quarantine_keeps_raw_lines(spark, odd):
    out = local_output_dir(spark, "test_ingest")
    valid = exports.csv_frequency_ingest(spark, odd, out_dir=out)
    rejected = exports.quarantined_records(spark, out)
    raw = read_table(spark, odd, "freq_exports")
    assert valid.count() + rejected.count() <= raw.count()
    assert rejected.where(F.col("raw").isNull() | F.col("reason").isNull()).count() == 0
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "field_count", "empty_word", "bad_count",
    }


def test_text_export_cuts_every_file_at_the_same_lines(spark, odd):
    out = local_output_dir(spark, "test_export_parts")
    lines = corpus.corpus(spark, odd).where(F.col("value").isNotNull())
    files.write_text_per_key(lines, out, "file_id", "line_no", "value", step=500)
    last = {r.file_id: r.last for r in lines.groupBy("file_id").agg(F.max("line_no").alias("last")).collect()}
    assert max(last.values()) > 500
    for folder in glob.glob(os.path.join(out, "file_id=*")):
        parts = glob.glob(os.path.join(folder, "part-*"))
        assert 1 <= len(parts) <= (last[int(folder.rsplit("=", 1)[1])] - 1) // 500 + 1
    back = files.scan_numbered_lines(spark, out, "file_id")
    got = {}
    for r in back.orderBy("file_id", "seq").collect():
        got.setdefault(r.file_id, []).append(r.value)
    want = {}
    for r in lines.orderBy("file_id", "line_no").collect():
        want.setdefault(r.file_id, []).append(r.value)
    assert got == want
