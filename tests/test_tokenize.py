"""Tokenizer profiles on edge cases, stage counts and ranking ties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordloom.functions.tokenize import first_token, split_lines, tokens, unicode_clean
from wordloom.operators import frequency as fq
from wordloom.plans import corpus, documents

# Lines made up for the test, one per tokenizer edge case:
# (line, unicode tokens, ascii tokens, lower tokens)
EDGE_LINES = [
    ("Sol, sol. SOL!", ["sol", "sol", "sol"], ["sol", "sol", "sol"], ["sol,", "sol.", "sol!"]),
    ("Él está aquí", ["él", "está", "aquí"], ["l", "est", "aqu"], ["él", "está", "aquí"]),
    ("don't e-mail", ["don t", "e mail"], ["dont", "email"], ["don't", "e-mail"]),
    ("a\tb", ["a", "b"], ["a\tb"], ["a", "b"]),
    ("a  b", ["a", "b"], ["a", "b"], ["a", "b"]),
    ("x\xa0y", ["x", "y"], ["xy"], ["x", "y"]),
    ("snake_case 3.14", ["snake_case", "3 14"], ["snake_case", "314"], ["snake_case", "3.14"]),
    ("¿ ... !", [], [], ["¿", "...", "!"]),
    ("cafe\N{COMBINING ACUTE ACCENT}", ["cafe"], ["cafe"], ["cafe\N{COMBINING ACUTE ACCENT}"]),
    ("Straße", ["straße"], ["strae"], ["straße"]),
    ("ΟΔΟΣ", ["οδος"], [], ["οδος"]),
    ("İz", ["i z"], ["iz"], ["i\N{COMBINING DOT ABOVE}z"]),
    ("中文 ½", ["中文", "½"], [], ["中文", "½"]),
    ("zero\u200bwidth", ["zero width"], ["zerowidth"], ["zero\u200bwidth"]),
    ("", [], [], []),
    (None, [], [], []),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, line) for i, (line, *_) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "id int, line string")


def _tokens_by_id(df, profile_name):
    out = df.select("id", F.coalesce(tokens("line", profile_name), F.array()).alias("t"))
    return {r.id: list(r.t) for r in out.collect()}


@pytest.mark.parametrize("profile_name, col", [("unicode", 1), ("ascii", 2), ("lower", 3)])
def test_profiles_on_edge_lines(edge, profile_name, col):
    got = _tokens_by_id(edge, profile_name)
    for i, case in enumerate(EDGE_LINES):
        assert got[i] == case[col], (profile_name, case[0])


def test_final_sigma_is_lowered_in_context(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",)], "line string")
    assert df.select(tokens("line", "unicode")).first()[0] == ["οδος"]
    assert df.select(tokens("line", "unicode")).first()[0][0][-1] == "ς"


def test_verbatim_and_space_equal_python_split(edge):
    verbatim = _tokens_by_id(edge, "verbatim")
    space = _tokens_by_id(edge, "space")
    for i, (line, *_) in enumerate(EDGE_LINES):
        assert verbatim[i] == (line.split() if line is not None else [])
        assert space[i] == (line.split(" ") if line is not None else [])


def test_unicode_clean_is_idempotent(edge):
    once = edge.select(unicode_clean("line").alias("t"))
    twice = once.select(F.col("t"), unicode_clean("t").alias("t2"))
    assert all(r.t == r.t2 for r in twice.collect())


def test_first_token(edge):
    got = {r.id: r.f for r in edge.select("id", first_token("line").alias("f")).collect()}
    for i, (line, *_) in enumerate(EDGE_LINES):
        parts = line.split() if line else []
        assert got[i] == (parts[0] if parts else None)


def test_split_lines_on_any_terminator(spark):
    df = spark.createDataFrame([("a\r\n\nb\rc",)], "text string")
    assert df.select(split_lines("text")).first()[0] == ["a", "", "b", "c"]


# Lines made up for the test.
STAGE_LINES = ["b a", "", "A  b !"]


@pytest.mark.parametrize(
    "profile_name, expected",
    [("unicode", (3, 5, 4, 2)), ("ascii", (3, 7, 4, 2))],
)
def test_stage_counts(spark, profile_name, expected):
    df = spark.createDataFrame([(s,) for s in STAGE_LINES], "value string")
    row = fq.stage_counts(df, profile_name=profile_name).first()
    assert tuple(row) == expected


def test_stage_counts_of_empty_input_are_zero(spark):
    df = spark.createDataFrame([], "value string")
    assert tuple(fq.stage_counts(df).first()) == (0, 0, 0, 0)


def test_ties_rank_by_word(spark):
    df = spark.createDataFrame([(s,) for s in STAGE_LINES], "value string")
    top = fq.top_words(fq.word_count(df), 10).collect()
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2)]


def test_counts_sum_to_clean_tokens(spark, sf001):
    total = corpus.word_count_unicode(spark, sf001).agg(F.sum("count")).first()[0]
    stages = corpus.stage_counts_unicode(spark, sf001).first()
    assert total == stages.clean_tokens


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = corpus.corpus(spark, sf001)
    a = fq.word_count(lines).collect()
    b = fq.word_count(lines.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_counts_add_over_a_union(spark, sf001):
    lines = corpus.corpus(spark, sf001)
    left = lines.where(F.col("file_id") % 2 == 0)
    right = lines.where(F.col("file_id") % 2 == 1)
    parts = fq.word_count(left).unionByName(fq.word_count(right))
    summed = parts.groupBy("word").agg(F.sum("count").alias("count"))
    whole = fq.word_count(lines)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, whole.collect()))


def test_top_k_is_prefix_of_full_order(spark, sf001):
    counts = corpus.word_count_unicode(spark, sf001)
    full = [(r.word, r["count"]) for r in fq.by_frequency(counts).limit(25).collect()]
    top = [(r.word, r["count"]) for r in fq.top_words(counts, 25).collect()]
    assert top == full


def test_document_texts_split_into_lines_first(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stages = documents.document_stage_counts(spark, tables).first()
    assert (stages.lines, stages.clean_tokens, stages.distinct_words) == (1829, 78356, 22669)
    top = fq.top_words(documents.document_word_count(spark, tables), 3).collect()
    assert [(r.word, r["count"]) for r in top] == [("the", 3237), ("of", 1827), ("and", 1344)]


def test_sql_form_equals_api_form(spark, sf001):
    sql = corpus.word_count_sql(spark, sf001).collect()
    api = corpus.word_count_ascii(spark, sf001).collect()
    assert sorted(map(tuple, sql)) == sorted(map(tuple, api))
