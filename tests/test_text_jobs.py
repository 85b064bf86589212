"""Jobs over plain text files, and monthly releases, on small hand-written input."""

from __future__ import annotations

import datetime
import json
import os

from scratch import local_output_dir
from wordloom.plans.corpus import report_text_files
from wordloom.plans.sinks import export_word_count_text_files


def text_folder(spark, *texts):
    folder = local_output_dir(spark, "test_texts")
    os.makedirs(folder)
    for number, text in enumerate(texts):
        with open(f"{folder}/{number}.txt", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    return folder


def test_report_of_both_profiles(spark):
    found = {r.profile: tuple(r)[1:] for r in report_text_files(spark, text_folder(spark, "b a\n\nA  b !\n")).collect()}
    assert found == {"unicode": (3, 5, 4, 2, "a", 2), "ascii": (3, 7, 4, 2, "a", 2)}


def test_report_without_words(spark):
    for text, lines in (("", 0), (" \n", 1)):
        found = {r.profile: r for r in report_text_files(spark, text_folder(spark, text)).collect()}
        assert found.keys() == {"unicode", "ascii"}
        for row in found.values():
            assert (row.lines, row.clean_tokens, row.distinct_words) == (lines, 0, 0)
            assert row.top_word is None and row.top_count is None


def test_word_count_of_text_files_is_exported_in_order(spark):
    folder, out = text_folder(spark, "b a\rcafé c\r\n", "a, b 'x'"), local_output_dir(spark, "test_counts")
    counts = export_word_count_text_files(spark, folder, out_dir=out, profile_name="ascii")
    want = [("a", 2), ("b", 2), ("c", 1), ("caf", 1), ("x", 1)]
    assert [tuple(r) for r in counts.collect()] == want
    lines = []
    for part in sorted(name for name in os.listdir(f"{out}/counts") if name.endswith(".csv")):
        with open(f"{out}/counts/{part}", encoding="utf-8") as written:
            lines += written.read().splitlines()
    assert [line for line in lines if line != '"word","count"'] == [f'"{w}","{n}"' for w, n in want]
    (report,) = [name for name in os.listdir(f"{out}/report") if name.endswith(".json")]
    with open(f"{out}/report/{report}", encoding="utf-8") as written:
        found = json.load(written)
    assert found["distinct_words"] == 5 and found["top_words"][0] == {"rank": 1, "word": "a", "count": 2}
