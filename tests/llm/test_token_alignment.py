"""Token alignment against a plain walk over both tokenizers' ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from factflow.llm import token_alignment
from factflow.llm.tables import saved
from tests.llm.corpus import SCHEMA, odd_texts, table

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_groups(text):
    """Lists of (ids of a, ids of b) that cover the same bytes; none if a tokenizer changes the text."""
    if not text:
        return []
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    raw = b" " + text.encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    letters = {letter: byte for byte in range(256) for letter in [byte_letter(byte)]}
    a_bytes = [bytes(letters[letter] for letter in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return []
    a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((a[i : a_ends.index(end) + 1], b[j : b_ends.index(end) + 1]))
        i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
    return groups


def byte_letter(byte):
    """The letter that stands for a byte in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte if byte in printable else 256 + [b for b in range(256) if b not in printable].index(byte))


def test_documents_are_aligned_like_a_plain_walk(spark):
    assert ByteLevel().decode([byte_letter(b) for b in "é ".encode()]) == "é "
    rows = [(i, t if t is None else t[:3000]) for i, t in odd_texts() if i is not None]
    rows += [(20, "a <|endoftext|> b </s>"), (21, "a ▁ piece sign"), (22, "  two  spaces\t\ttabs "), (23, "naïve 𝔘nicode 漢字かな 🙂🙂"), (24, "x" * 5000)]
    groups = {i: plain_groups(text) for i, text in rows}
    assert not groups[21] and groups[20]
    links = Counter((a[-1], b[-1]) for i, _ in rows for a, b in groups[i])
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    want = []
    for i, _ in rows:
        own = [(a[-1], b[-1]) for a, b in groups[i]]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        want.append((
            i, sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(own), len(own),
            sum(links[link] == most[link[1]] for link in own), sum(links[link] for link in own),
            hashlib.sha256(shown.encode()).hexdigest() if own else "",
        ))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    aligned = saved(token_alignment.align_documents(table(spark, rows)), "aligned")
    for frequent in (4, token_alignment.FREQUENT):  # with rare links in a join of their own, and with none
        found = token_alignment.score_alignments(aligned, frequent).select(names)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_invalid_bytes_and_empty_tables(spark):
    docs = spark.sql("select 1L as doc_id, cast(x'61ff62' as string) as text union all select null, 'alone'")
    found = {r.doc_id: r for r in token_alignment.score_alignments(token_alignment.align_documents(docs)).collect()}
    assert found[1].n_a == found[1].count_sum == 0 and found[1].groups_sha256 == ""
    assert found[None].n_links > 0
    empty = token_alignment.align_documents(spark.createDataFrame([], SCHEMA))
    assert token_alignment.score_alignments(empty).count() == 0


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_end_at_every_shared_end(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    groups = token_alignment.aligned_groups(np.array(a), np.array(b)).tolist()
    assert [a[a1 - 1] for _, a1, _, _ in groups] == [b[b1 - 1] for *_, b1 in groups] == sorted(set(a) & set(b))
    assert [g[0] for g in groups] == [0] + [g[1] for g in groups[:-1]]
    assert [g[2] for g in groups] == [0] + [g[3] for g in groups[:-1]]


def test_query_columns(spark, sf_small):
    found = token_alignment.document_alignments(spark, sf_small)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
