"""The quality model learns from some documents and is right about others."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from factflow.llm import quality
from tests.llm.corpus import SCHEMA, odd_texts, table, words


def made_up_text(i):
    """Prose, or one of three kinds of junk, made up for the test."""
    own = words(i, 40 + i % 50)
    kind = i % 8
    if kind == 0:
        return " ".join(own).upper() + "!!"
    if kind == 1:
        return " ".join(own[:3] * 20)
    if kind == 2:
        return "### ".join(own)
    return " ".join(own).capitalize() + "."


def test_held_out_accuracy(spark):
    texts = {i: made_up_text(i) for i in range(900)}
    docs = table(spark, list(texts.items()) + [(None, None)])
    labels = spark.createDataFrame([(i, int(i % 8 > 2)) for i in texts] + [(5, None), (None, 1), (7, 1)], "doc_id long, quality int")
    described = quality.text_features(docs)
    scores = quality.score_texts(described, quality.fit_quality(described, labels))
    rows = scores.select("doc_id", "score", quality.held_out(F.col("doc_id")).alias("held_out")).collect()
    assert len(rows) == 901 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 200
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 8 > 2) for r in unseen]) > 0.97
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.score >= 0.5}


def test_pairs_explain_what_single_features_cannot():
    rng = random.Random(1)
    values = np.array([[rng.random(), rng.random()] for _ in range(4000)])
    y = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    assert np.mean((quality.fit(values, y).score(values) > 0.5) == y) > 0.95


def test_odd_rows_and_no_labels(spark):
    docs = table(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, quality int")
    described = quality.text_features(docs)
    assert {r.score for r in quality.score_texts(described, quality.fit_quality(described, none)).collect()} == {0.5}
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.drop_low_quality(empty, none).count() == 0
