"""Near copies against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from factflow.llm import near_copies
from tests.llm.corpus import SCHEMA, odd_texts, table, words


def plain_fingerprint(text):
    own = (text or "").encode().lower().split()
    shingles = [b" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64(s, 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The component of each node, for links between all prints at 3 bits or fewer."""
    left, found = set(prints), {}
    while left:
        queue = [left.pop()]
        group = set(queue)
        while queue:
            at = queue.pop()
            near = {p for p in left if (p ^ at).bit_count() <= 3}
            left -= near
            group |= near
            queue += near
        found |= dict.fromkeys(group, frozenset(group))
    return found


def test_documents_are_grouped_by_fingerprint(spark):
    rows = odd_texts()
    for i in range(40):
        text = words(50 + i % 4, 200)
        text[i * 3] = "changed"
        rows.append((100 + i, " ".join(text)))
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    linked = groups({p for _, p in prints})
    assert len(set(linked.values())) < len(linked)
    want = [(doc_id, p, min(i for i, q in prints if i is not None and q in linked[p])) for doc_id, p in prints if doc_id is not None]
    docs = table(spark, rows)
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_copies.near_copy_groups(docs).collect()]
    assert sorted(f for f in found if f[0] is not None) == sorted(want)
    kept = near_copies.drop_near_copies(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == {c for _, _, c in want}


@pytest.mark.parametrize("bucket_size", [8, 1024])
def test_dense_groups_lose_no_link(spark, bucket_size):
    """Many prints around a few centres, in buckets that must be divided and in whole ones."""
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:4]:
        weak = rng.sample(range(64), 14)
        prints |= {centre ^ sum(1 << b for b in rng.sample(weak, rng.randrange(6))) for _ in range(80)}
    rows = spark.createDataFrame([(near_copies.signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in near_copies.fingerprint_links(rows, bucket_size).collect()]
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[root(a)] = root(b)
    want = groups(prints)
    assert all((root(a) == root(b)) == (want[a] is want[b]) for a in prints for b in prints)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copy_groups(docs).count() == 0
    assert near_copies.drop_near_copies(docs).count() == 0
