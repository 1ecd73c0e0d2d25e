"""Repeated passages against a comparison of all windows in order."""

from __future__ import annotations

from factflow.llm import repeated_passages
from tests.llm.corpus import SCHEMA, odd_texts, table, words

SIZE = repeated_passages.WINDOW


def expected(texts):
    seen, kept = set(), {}
    for doc_id, text in sorted(texts.items()):
        own = (text or "").encode().split()
        gone = set()
        for i in range(len(own) - SIZE + 1):
            window = tuple(own[i : i + SIZE])
            if window in seen:
                gone.update(range(i, i + SIZE))
            seen.add(window)
        kept[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return kept


def test_every_repeated_window_goes(spark):
    """Passages of all lengths around a window's, at all alignments, also within one document."""
    source = words(3, 400)
    texts = {doc_id: text for doc_id, text in odd_texts() if doc_id not in (None, 6)}
    texts |= {100: " ".join(source)}
    for i in range(60):
        passage = source[i * 5 : i * 5 + SIZE - 2 + i % 20]
        texts[200 + i] = " ".join(words(1000 + i, i % 17) + passage + words(2000 + i, 8))
    texts[300] = " ".join(source[:50] + ["between"] + source[10:40])
    texts[301] = " ".join(["same"] * 70)
    found = repeated_passages.cut_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected(texts)


def test_rows_without_or_with_repeated_ids(spark):
    base = " ".join(words(1, 60))
    rows = repeated_passages.cut_repeated_passages(table(spark, [(None, base), (6, base), (6, base), (7, base)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("6", 0), ("6", 0), ("7", 60), ("None", 0)]


def test_cover_meets_every_pair_of_alignments():
    members, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_empty_table(spark):
    assert repeated_passages.cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
