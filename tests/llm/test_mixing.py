"""Mixing of made-up sources, against budgets shared out step by step."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wordloom.llm.mixing import mix_corpus, mix_documents
from wordloom.sources.tables import fresh_output_dir

SCHEMA = "doc_id long, text string, source string, size string, key int, range int"
WEIGHTS = "source string, weight int"


def shared_out(sizes, weights, repeats):
    """Share all words by weight; what exceeds a source's limit goes to the others, again and again."""
    limits = {name: repeats * size for name, size in sizes.items()}
    targets = dict.fromkeys(sizes, 0.0)
    free, left = set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and free:
        total = sum(weights[name] for name in free)
        for name in free:
            targets[name] += left * weights[name] / total
        left = sum(max(0.0, targets[name] - limits[name]) for name in free)
        for name in set(free):
            if targets[name] >= limits[name]:
                targets[name] = limits[name]
                free.remove(name)
    return targets


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame([(i, t, s, "x", 0, 0) for i, t, s in rows], SCHEMA)
    folder = fresh_output_dir(spark, "tests")
    return mix_documents(docs, spark.createDataFrame(weights, WEIGHTS), folder, **options).collect()


def test_targets_and_taken_words(spark, odd_rows):
    rows = [(i, "word " * (1 + i * 7 % 40), "abc"[i % 3 if i % 5 else 0]) for i in range(600)]
    rows += [(1000 + i, "few words", "small") for i in range(5)] + [(2000, " \t\n", "blank")]
    rows += [(i, text, None) for i, text in odd_rows]
    weights = {"a": 1, "b": 2, "c": 3, "small": 4, "blank": 1, None: 2}
    found = mixed(spark, rows, list(weights.items()))
    assert sorted((r.doc_id or -1, r.source or "") for r in found) == sorted((i or -1, s or "") for i, _, s in rows)
    sizes, taken, cut = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        cut[r.source] += bool(r["size"] and r.taken % r["size"])
        assert 0 <= r.taken <= 3 * r["size"]
    want = shared_out(sizes, weights, 3)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert max(cut.values()) <= 1
    assert taken["small"] == 30 and taken["blank"] == 0


def test_complete_passes_come_first(spark):
    rows = [(i, "one two three", "small") for i in range(100)] + [(i, "a b c", "large") for i in range(200, 400)]
    found = mixed(spark, rows, [("small", 5), ("large", 1)])
    assert {r.taken for r in found if r.source == "small"} <= {6, 7, 8, 9}
    assert {r.taken for r in found if r.source == "large"} <= {0, 1, 2, 3}


def test_good_texts_are_drawn_more_often_and_reruns_agree(spark):
    rows = [(i, "all letters here" if i % 2 else "12 34 5678 x", "a") for i in range(4000)]
    rows += [(i, "some other words", "b") for i in range(5000, 9000)]
    weights = [("a", 1), ("b", 3)]
    found = mixed(spark, rows, weights)
    good = sum(r.taken > 0 for r in found if r.source == "a" and r.doc_id % 2)
    poor = sum(r.taken > 0 for r in found if r.source == "a" and not r.doc_id % 2)
    assert good > 2 * poor > 0
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixed(spark, rows[::-1], weights)))
    other = mixed(spark, rows, weights, seed=1)
    assert {r.doc_id for r in other if r.taken} != {r.doc_id for r in found if r.taken}


def test_no_documents(spark):
    assert mixed(spark, [], []) == []


def test_sources_of_a_table_weigh_one_two_three(spark):
    folder = fresh_output_dir(spark, "tests")
    rows = [(i, "w " * 10, name) for i, name in enumerate([*"abcd", None] * 30)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    targets = {r.source: r.target for r in mix_corpus(spark, folder).collect()}
    assert targets == pytest.approx({s: 1500 * w / 9 for s, w in zip([*"abcd", None], (1, 2, 3, 1, 2))})
