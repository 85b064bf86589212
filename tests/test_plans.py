"""Plan shape: pruned scans, pushed filters, no Python in built-in operators, bounded ranking."""

from __future__ import annotations

import re
from wordloom.plans import corpus, facts


def _plan(df, capsys):
    """Optimised logical and physical plan text, as ``explain`` prints it."""
    capsys.readouterr()
    df.explain(mode="extended")
    return capsys.readouterr().out


def test_word_count_scans_only_needed_columns_and_stays_in_jvm(spark, sf001, capsys):
    plan = _plan(corpus.word_count_unicode(spark, sf001), capsys)
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,value:string,ingested_at" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # count-first plan: two aggregations over exploded pieces, cleaning in between
    assert plan.count("HashAggregate") >= 4


def test_threshold_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(facts.threshold_filter(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.0)]" in plan


def test_per_file_ranking_limits_before_shuffle(spark, sf001, capsys):
    plan = _plan(corpus.top_words_per_file(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan


def test_dimension_join_is_broadcast(spark, sf001, capsys):
    plan = _plan(facts.join_summary(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan


def test_stage_counts_scan_once_and_clean_in_one_step(spark, sf001, capsys):
    capsys.readouterr()
    corpus.stage_counts_unicode(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    nodes = re.split(r"\n(?=\(\d+\) )", plan)
    assert sum(1 for n in nodes if n.startswith("(") and "Scan parquet" in n.split("\n")[0]) == 1
    assert sum(1 for n in nodes if n.startswith("(") and "regexp_replace" in n) == 1


def test_two_profiles_share_one_collapse_of_the_corpus(spark, sf001, capsys):
    summary = corpus.corpus_summary(spark, sf001)
    summary.collect()
    capsys.readouterr()
    summary.explain()
    final = capsys.readouterr().out
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
