"""The command line runs jobs over text files and passes parameters on."""

from __future__ import annotations

import pytest

from scratch import local_output_dir
from wordloom import cli


def test_counts_a_text_folder_with_a_chosen_profile(spark):
    folder = local_output_dir(spark, "cli")
    spark.createDataFrame([("One two, two",), ("café",)], "value string").write.text(f"{folder}/texts")
    expected = {
        "unicode": {"one": 1, "two": 2, "café": 1},
        "verbatim": {"One": 1, "two,": 1, "two": 1, "café": 1},
    }
    for profile, words in expected.items():
        out = f"{folder}/{profile}"
        cli.main(["word_count_text_files", f"{folder}/texts", out, "--set", f"profile_name={profile}"])
        assert {r.word: r["count"] for r in spark.read.parquet(out).collect()} == words
