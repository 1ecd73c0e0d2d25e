"""Groups of similar documents against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from factflow.llm import shingle_join
from tests.llm.corpus import SCHEMA, odd_texts, table, words


def plain_set(text):
    own = (text or "").encode().lower().split()
    return frozenset(b" ".join(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def plain_groups(rows):
    """doc_id, set size and smallest linked doc_id, from links between all pairs."""
    sets = [(i, plain_set(text)) for i, text in rows]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets)


def edited_copies(first_id, seed, copies, length, edits):
    rng = random.Random(seed)
    base = words(seed, length)
    for i in range(copies):
        text = list(base)
        for at in rng.sample(range(length), rng.randrange(edits)):
            text[at] = f"new{rng.randrange(10_000)}"
        yield first_id + i, " ".join(text)


def made_up_documents():
    """Groups of copies with few to many edits, and one passage in many otherwise different texts."""
    rows = [(i, text) for i, text in odd_texts() if i is not None]
    passage = " ".join(words(77, 40))
    rows += [(100 + i, f"{' '.join(words(200 + i, 30))} {passage}") for i in range(60)]
    rows += [(200 + i, f"{passage} {' '.join(words(300 + i, 3))}") for i in range(30)]
    for seed, (copies, length, edits) in enumerate([(80, 120, 8), (40, 60, 4), (30, 300, 12)]):
        rows += edited_copies(1000 * (seed + 1), seed + 20, copies, length, edits)
    return rows


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SHINGLES": 1500, "SMALL_GROUP": 8, "HOT": 20}])
def test_similar_documents_are_grouped(spark, monkeypatch, limits):
    """Also with clusters that take several blocks, and with large groups round a shingle."""
    for name, value in limits.items():
        monkeypatch.setattr(shingle_join, name, value)
    rows = made_up_documents()
    want = plain_groups(rows)
    assert len({g for *_, g in want}) < len(want) - 100
    found = shingle_join.similar_groups(table(spark, rows))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == want


def test_tree_finds_the_links_of_all_pairs():
    rng = random.Random(8)
    for _ in range(60):
        pool = rng.sample(range(10**9), 80)
        sets = [np.array(sorted(rng.sample(pool, rng.randrange(50, 80)))) for _ in range(rng.randrange(1, 30))]
        group = list(range(len(sets)))
        for i, j in shingle_join.exact_links(sets):
            group = [group[i] if g == group[j] else g for g in group]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                shared = len(np.intersect1d(a, b))
                assert group[i] == group[j] or 100 * shared < 80 * (len(a) + len(b) - shared)


def test_rows_without_id_or_words_and_empty_tables(spark):
    text = " ".join(words(5, 30))
    found = shingle_join.similar_groups(table(spark, [(None, text), (2, text), (3, text), (4, None), (5, " ")]))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 26, 2), (3, 26, 2), (4, 0, 4), (5, 0, 5), (None, 26, None)]
    assert shingle_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
