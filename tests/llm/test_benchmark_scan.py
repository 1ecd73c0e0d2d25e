"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import re

import pytest

from factflow.llm import benchmark_scan
from tests.llm.corpus import SCHEMA, odd_texts, table, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size):
    own, places, found = split(text), set(), set()
    for item, item_text in items:
        parts = split(item_text)
        for window in {tuple(parts[i : i + size]) for i in range(max(1, len(parts) - size + 1))} if parts else ():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    places.update(range(i, i + len(window)))
                    found.add(str(item or ""))
    return sorted(places), sorted(found)


@pytest.mark.parametrize("block_patterns", [7, 200_000])
def test_hits(spark, block_patterns):
    question = words(5, 25)
    items = [(1, " ".join(question)), (2, "Short, question"), (3, None), (4, "?!"), (None, " ".join(words(1, 60)[5:30])), (1, "é è")]
    rows = odd_texts()[:5] + odd_texts()[8:12] + [
        (30, "say: " + ", ".join(question[3:20]).upper() + "."), (31, "a short question short"), (32, " ".join(question[:9])),
    ]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_scan.benchmark_hits(docs, benchmark, block_patterns).collect()}
    clean = set()
    for doc_id, text in rows:
        places, names = expected(text, items, benchmark_scan.WINDOW)
        r = found[doc_id]
        assert (r.n_words, r.hit_words, r["items"]) == (len(split(text)), places, names)
        assert [w for s in r.spans for w in split(text[s.start : s.end])] == [split(text)[i] for i in places]
        clean |= set() if places else {doc_id}
    kept = benchmark_scan.drop_contaminated(docs, benchmark, block_patterns)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_scan.benchmark_hits(docs, benchmark).count() == 0
    assert benchmark_scan.drop_contaminated(table(spark, {1: "a"}), benchmark).count() == 1
