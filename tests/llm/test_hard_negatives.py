"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, block int"


def plain_negatives(rows):
    """The same result from lists: every score is computed."""
    least = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * x) for x in np.array(vector, np.float32).tolist()]
        least[vec_id] = min(least.get(vec_id, row), row)
    found = []
    for anchor_id, (label, anchor) in least.items():
        if anchor_id % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(anchor, v, strict=False)) for i, (_, v) in least.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if least[i][0] == label and i != anchor_id][:5]:
            top = scores[positive]
            fits = [i for i in order if least[i][0] != label and 80 * top <= 100 * scores[i] <= 100 * top][:5]
            found += [(anchor_id, positive, rank + 1, i, top, scores[i]) for rank, i in enumerate(fits)]
    return sorted(found)


def made_up_vectors():
    """Clusters with labels that cut through them, one very common vector, and odd rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in centres[i % 6]], rng.randrange(3)) for i in range(600)]
    rows += [(i, centres[0], i % 2) for i in range(600, 800)]
    rows += [(800 + i, [0.0] * 12, i % 3) for i in range(20)]
    rows += [(830, None, 1), (831, [None] * 12, 1), (832, [math.nan] * 12, 1), (833, [math.inf] * 12, 1), (840, centres[1], None)]
    rows += [(None, centres[1], 1), (850, [], 1), (860, centres[2][:5], 0), (870, centres[3], 2), (870, centres[3], 2), (880, centres[3], 2)]
    return rows + [(880, centres[4], 1)]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_mined_negatives(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, size in (("BUCKET_ROWS", 32), ("BLOCK_ROWS", 150), ("BLOCK_ANCHORS", 20)):
            monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_negatives(rows)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_pruning_keeps_every_row_above_the_least_score():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(300, 8)))
    table = hard_negatives.pa.table({"vec_id": np.arange(300), "label": np.zeros(300, int), "vector": list(vectors)})
    (bucket,) = hard_negatives.buckets(table, 8)
    pruned = 0
    for anchor in vectors[:40]:
        scores = bucket.vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99]):
            rows = np.arange(300)[hard_negatives.candidates(bucket, anchor, np.linalg.norm(anchor), least)]
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
            pruned += 300 - len(rows)
    assert pruned


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
