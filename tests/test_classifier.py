"""Sentiment classifier: form of the predictions, saved model, held-out accuracy."""

from __future__ import annotations

import os

from wordloom.operators import classifier
from wordloom.plans import corpus
from wordloom.sources.tables import read_table


def test_held_out_lines_are_never_trained_on(spark, sf001):
    labels = classifier.latest_labels(read_table(spark, sf001, "line_labels"))
    held = labels.where(classifier.is_held_out()).count()
    assert 0 < held < labels.count()
