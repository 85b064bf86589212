"""Dictionary, growth and spelling jobs on small tables made up for the test."""

from __future__ import annotations

import datetime
import os
from random import Random

import pytest
from wordloom.operators.spelling import suggestions


def day(number):
    return datetime.datetime(2026, 3, number)


def one_edit_away(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    near |= {a + c + b for a, b in cuts for c in alphabet} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return near - {word}


def brute_force(counts, ratio):
    alphabet = set("".join(counts))
    found = set()
    for word, count in counts.items():
        near = [(-counts[w], w) for w in one_edit_away(word, alphabet) if counts.get(w, 0) >= ratio * count]
        if near:
            found.add((word, count, min(near)[1], -min(near)[0]))
    return found


def test_suggestions_for_typing_errors(spark):
    counts = {"casa": 30, "casas": 4, "cas": 3, "csaa": 1, "sol": 1}
    found = suggestions(spark.createDataFrame(list(counts.items()), "word string, count bigint"))
    assert {tuple(r) for r in found.collect()} == {("cas", 3, "casa", 30), ("csaa", 1, "casa", 30)}


def test_suggestions_equal_brute_force(spark):
    """Over short random words, so that nearly all have neighbours and ties, and a long one."""
    random = Random(5)
    counts = {"".join(random.choices("abé😀", k=random.randint(1, 5))): 4 ** random.randint(0, 5) for _ in range(500)}
    long = "ab" * 100
    counts |= {long: 90, long[:-1]: 2, long[:50] + "b" + long[50:]: 3}
    frame = spark.createDataFrame(list(counts.items()), "word string, count bigint")
    for ratio in (1.5, 10):
        assert {tuple(r) for r in suggestions(frame, ratio).collect()} == brute_force(counts, ratio)
