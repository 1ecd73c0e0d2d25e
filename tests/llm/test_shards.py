"""Sharding gives every row its own place, evenly."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factflow.llm import shards
from tests.llm.corpus import SCHEMA, odd_texts, table


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 97, 1000, 5003])
def test_places_are_a_permutation(spark, rows):
    places = [r[0] for r in spark.range(rows).select(shards.shuffled_place(F.col("id"), rows)).collect()]
    assert sorted(places) == list(range(rows))
    assert rows < 90 or places != sorted(places)


def test_shards_are_even_and_repeatable(spark):
    docs = table(spark, odd_texts() + [(i, "x" * (i % 50)) for i in range(100, 300)])
    found = shards.shard_rows(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shards.shard_rows(docs.repartition(5), shards=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_empty_table(spark):
    assert shards.shard_rows(spark.createDataFrame([], SCHEMA)).count() == 0
