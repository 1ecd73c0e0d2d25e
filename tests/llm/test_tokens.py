"""Packing and token counts against whole texts encoded by the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from factflow.llm import packing, token_counts, tokens
from tests.llm.corpus import SCHEMA, odd_texts, table, words

TEXTS = [(20, "a  b \n c"), (21, " lead"), (22, "trail "), (23, "<|endoftext|> it's 12 3"), (24, "x  y\n\nz"), (25, "line\n\n\nend\n")]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.default_tokenizer())


def test_ids_are_those_of_the_same_vocabulary_elsewhere(encoder):
    """The vocabulary's file for another library gives the same ids and lengths."""
    other = Tokenizer.from_file(tokens.default_tokenizer().replace(".tiktoken", ".json"))
    other.encode_special_tokens = True
    for _, text in odd_texts() + TEXTS:
        ids = encoder.encode(text or "")
        assert ids.tolist() == other.encode(text or "", add_special_tokens=False).ids
        assert encoder.token_bytes[ids].sum() == len((text or "").encode())


@pytest.mark.parametrize("text", ["a{}b", "a{} b\n{}", "{}é", "{}", "it's{}, {}\n1"])
@pytest.mark.parametrize("space", [" ", "\n", "\u3000", " \t\r\n"])
def test_very_long_white_space(encoder, text, space):
    other = Tokenizer.from_file(tokens.default_tokenizer().replace(".tiktoken", ".json"))
    text = text.replace("{}", space * (1_200_000 // len(space)))
    assert encoder.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_pieces_make_up_their_documents(spark, encoder):
    rows = odd_texts() + TEXTS + [(i, " ".join(words(i, i))) for i in range(100, 160)]
    rows = [r for r in rows if r[0] is not None and r[0] != 6]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(table(spark, rows)).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4")
        assert ids.tolist() == [*encoder.encode(text or ""), packing.END_OF_DOCUMENT]
        assert {p.doc_tokens for p in own} == {len(ids)}
    not_full = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        not_full += sum(p.length for p in own) < own[0].sequence_length
    assert not_full <= 3  # one for each partition


def test_step_groups_have_equal_sizes():
    sequences = [[packing.Piece(1, 0, b"0000" * n, n)] for n in range(1, 257)]
    groups = packing.step_groups(sequences, 2048)
    assert {groups.count(g) for g in range(4)} == {64}


def test_line_counts_add_up(spark, encoder):
    rows = [r for r in odd_texts() + TEXTS if r[0] not in (None, 6)]
    total, lines = defaultdict(float), defaultdict(int)
    for r in token_counts.count_tokens(table(spark, rows)).collect():
        total[r.doc_id] += r.tokens
        lines[r.doc_id] += 1
    for doc_id, text in rows:
        assert total[doc_id] == len(encoder.encode(text or ""))
        assert lines[doc_id] == (text or "").count("\n") + 1


@pytest.mark.parametrize(("rule", "counts"), [("first", [1, 0]), ("last", [0, 1]), ("share", [0.5, 0.5])])
def test_tokens_that_cross_a_border(spark, encoder, rule, counts):
    text = " the"
    assert len(encoder.encode(text)) == 1
    docs = table(spark, {1: text, 2: None}).selectExpr("doc_id", "text", "array(struct(0 as start, 2 as end), struct(2 as start, 4 as end)) as s")
    found = token_counts.count_tokens(docs, "s", rule).filter("doc_id = 1").orderBy("section").collect()
    assert [r.tokens for r in found] == counts


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs).count() == 0
    assert token_counts.count_tokens(docs).count() == 0
