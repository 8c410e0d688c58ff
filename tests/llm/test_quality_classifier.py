"""The rule ensemble on small made-up texts: held-out accuracy, and rules against their plain meaning."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import quality_classifier
from ledgerflow.llm.quality_classifier import Rule, RuleEnsemble

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("ban", "cet", "dor", "fim", "gul")]


def made_up(n):
    """Good texts are prose; bad ones have symbols after each word, shout or repeat themselves."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(WORDS, rng.integers(30, 200)))
        spoiled = (text, text, text.replace(" ", " # "), text.upper() + "!!", " ".join([text[:20]] * 30))[i % 5]
        rows.append((i, spoiled, int(i % 5 < 2)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(600)
    odd = [(900, None), (901, ""), (901, ""), (None, "two words"), (902, "x" * 300_000)]
    docs = spark.createDataFrame([(i, t, 0.0, 1) for i, t, _ in rows] + [(*r, None, 1) for r in odd], "doc_id bigint, text string, score double, label int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    got = quality_classifier.score_quality(docs, labels, F.col("doc_id") % 3 == 0).collect()
    truth = {i: q for i, _, q in rows}
    assert len(got) == 605 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held_out) == 200 and np.mean([(r.score > 0.5) == truth[r.doc_id] for r in held_out]) > 0.97
    # Labels of held-out documents are not read.
    other = labels.withColumn("quality", F.when(F.col("doc_id") % 3 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality_classifier.score_quality(docs, other, F.col("doc_id") % 3 == 0).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_without_documents_or_two_kinds_of_labels(spark):
    docs, labels = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    never = F.col("doc_id") < 0
    assert quality_classifier.score_quality(docs.limit(0), labels, never).count() == 0
    assert quality_classifier.score_quality(docs, labels.limit(0), never).first().score == 0.5
    assert quality_classifier.score_quality(docs, labels, never).first().score > 0.9


def test_rules_compile_to_their_meaning(spark):
    rule = Rule().tightened("marks", 0.2, above=True).tightened("marks", 0.1, above=True).tightened("words", 9.0, above=False)
    assert rule == Rule(frozenset({("marks", 0.2)}), frozenset({("words", 9.0)}))
    frame = spark.createDataFrame([(0.3, 9.0), (0.3, 10.0), (0.15, 5.0), (0.2, 5.0)], "marks double, words double")
    scores = [r[0] for r in frame.select(RuleEnsemble(-1.0, {rule: 3.0}).score()).collect()]
    assert np.allclose(scores, [1 / (1 + math.exp(-2))] + [1 / (1 + math.exp(1))] * 3)
