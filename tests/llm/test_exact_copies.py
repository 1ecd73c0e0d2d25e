"""Exact copies against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from factflow.llm import exact_copies
from tests.llm.corpus import SCHEMA, odd_texts, table


def normalised(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalised(text)].append(doc_id)
    return groups


@pytest.mark.parametrize("capacity", [1, 2, 1000])
def test_groups_of_equal_texts(spark, capacity):
    rows = odd_texts() + [(i, "frequent  text") for i in range(100, 160)]
    groups = expected(rows)
    found = exact_copies.copy_groups(table(spark, rows), capacity).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = groups[bytes(r.digest)]
        keep = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


def test_dropping_keeps_one_row_of_each_text(spark):
    rows = odd_texts() + [(i, "frequent") for i in range(100, 160)]
    docs = table(spark, rows)
    kept = exact_copies.drop_exact_copies(docs, 2)
    assert kept.columns == docs.columns
    ids = sorted((min((i for i in g if i is not None), default=None) for g in expected(rows).values()), key=str)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == ids


def test_summary_keeps_every_frequent_digest():
    counts = {bytes([i]): 1 for i in range(50)} | {b"often": 40}
    assert b"often" in exact_copies.shrink(counts, 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copy_groups(docs).count() == 0
    assert exact_copies.drop_exact_copies(docs).count() == 0
