"""Aligns the tokens that two tokenizers cut the same text into.

Both tokenizers cut the same bytes, so wherever tokens of both end at one byte
the text splits into parts that can be aligned on their own. Such a shared cut
is looked for near the middle of an interval by bisection, then in both halves.
An interval without a shared cut inside is a group: its tokens cover the same
bytes and belong together.

The last two tokens of a group end together and are linked. How often two ids
are linked over the whole corpus tells which id of the first vocabulary stands
for one of the second. The number of different links is not bounded by the
vocabularies in a useful way, so only links that make up more than one in
FREQUENT of all are broadcast, at most FREQUENT rows; the others are rare and
meet their counts in an ordinary join.

Defined cases: a null or empty text, a text that is not valid UTF-8 and one
that either tokenizer changes (its tokens' bytes differ from the text's) have
no tokens, groups or links; rows that repeat a doc_id each get their own
result; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.llm import tokens
from factflow.llm.tables import saved
from factflow.session import ship_by_value

PIECE_FILE = "piece_bpe_32k.model"
FREQUENT = 2**18
TOGETHER = 256
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


class PieceEncoder:
    """Ids of a sentence-piece model, and the bytes each id stands for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self.piece_bytes(i) for i in range(self.model.get_piece_size())]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def middle_cuts(a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """For each interval (a0, a1, b0, b1), the places in ``a`` and ``b`` of a shared end near its middle, or -1.

    From the middle on, an end of ``a`` is looked up in ``b`` by bisection. If
    it is not there, the search goes on at the next place where both could end
    together, first towards the interval's end and then towards its start.
    An interval's own last ends are shared already and do not count.
    """
    cuts = np.full((len(parts), 2), -1)
    a0, a1 = parts[:, 0], parts[:, 1] - 1
    middle = (a0 + a1) // 2
    for side, first in (("left", middle), ("right", middle - 1)):
        waiting = np.flatnonzero(cuts[:, 0] < 0)
        at = first[waiting]
        while len(waiting):
            inside = (at >= a0[waiting]) & (at < a1[waiting])
            waiting, at = waiting[inside], at[inside]
            found = np.searchsorted(b, a[at], side) - (side == "right")
            # Before the first end of b there is nothing more to share.
            near = b[np.maximum(found, 0)]
            shared = near == a[at]
            cuts[waiting[shared]] = np.stack([at[shared], found[shared]], 1)
            waiting, near, found = waiting[~shared], near[~shared], found[~shared]
            at = np.where(found < 0, -1, np.searchsorted(a, near, side) - (side == "right"))
    return cuts


def aligned_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (a0, a1, b0, b1) of tokens a[a0:a1] and b[b0:b1] that cover the same bytes, in text order.

    ``a`` and ``b`` hold the ends of all tokens in bytes; the last ends are
    equal. All intervals of one depth are halved together.
    """
    parts = np.array([(0, len(a), 0, len(b))][: len(a)], np.int64).reshape(-1, 4)
    groups = []
    while len(parts):
        cuts = middle_cuts(a, b, parts)
        halved = cuts[:, 0] >= 0
        groups.append(parts[~halved])
        (a0, a1, b0, b1), (i, j) = parts[halved].T, cuts[halved].T + 1
        # In text order, which keeps the look-ups of the next depth close together.
        parts = np.stack([a0, i, b0, j, i, a1, j, b1], 1).reshape(-1, 4)
    found = np.concatenate([parts, *groups])
    return found[np.argsort(found[:, 0])]


def text_or_none(raw: bytes | None) -> str | None:
    try:
        return raw.decode() if raw else None
    except UnicodeDecodeError:
        return None


def align_documents(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document with its groups' digest and its links as ``a * 2**32 + b``.

    ``ranks`` is the file of the first tokenizer and ``pieces`` that of the
    second, which puts a space before each text; the first gets the text with
    that space. By default both come from the folder TOKENIZER_DIR. The digest
    is taken of all groups, like ``a1,a2|b1;a3|b2,b3``.
    """
    ship_by_value(sys.modules[__name__], tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = tokens.Encoder(ranks or tokens.default_tokenizer())
        second = PieceEncoder(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
        lengths = np.array([len(piece) for piece in second.pieces])
        # Ids as text with what follows them: a comma, or the sign that ends a group's half.
        a_names = [f"{i}{after}" for i in range(len(first.token_bytes)) for after in ",|"]
        names = a_names + [f"{i}{after}" for i in range(len(lengths)) for after in ",;"]

        # A few documents at a time keep the arrays small.
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
            texts = [text_or_none(t.as_py()) for t in batch.column(2)]
            b_ids = second.encode([text or "" for text in texts])
            kept = [bool(t) and b"".join([second.pieces[i] for i in b]) == b" " + t.encode() for t, b in zip(texts, b_ids, strict=True)]
            # The byte-level vocabulary never changes a text.
            a_ids = [first.encode(" " + text) if keep else np.zeros(0, np.uint32) for text, keep in zip(texts, kept, strict=True)]
            b_ids = [np.array(b if keep else [], np.int64) for b, keep in zip(b_ids, kept, strict=True)]
            n_a, n_b = [np.array([len(ids) for ids in side]) for side in (a_ids, b_ids)]
            # The batch is aligned as one text: its documents' ends are shared cuts.
            a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids)
            groups = aligned_groups(np.cumsum(first.token_bytes[a]), np.cumsum(lengths[b]))
            a0, a1, b0, b1 = groups.T
            links = a[a1 - 1] << 32 | b[b1 - 1]
            # Each group's tokens of a, then those of b.
            shown = np.zeros(len(a) + len(b), np.int64)
            a_codes, b_codes = 2 * a, 2 * b + len(a_names)
            a_codes[a1 - 1] += 1
            b_codes[b1 - 1] += 1
            shown[np.arange(len(a)) + np.repeat(b0, a1 - a0)] = a_codes
            shown[np.arange(len(b)) + np.repeat(a1, b1 - b0)] = b_codes
            ends = np.cumsum(n_a + n_b)
            digests = [
                hashlib.sha256("".join([names[i] for i in shown[end - n : end].tolist()])[:-1].encode()).hexdigest() if n else ""
                for end, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)
            ]
            starts = np.searchsorted(a0, np.cumsum([0, *n_a]))
            columns = [pa.array(x, pa.int64()) for x in (n_a, n_b, np.diff(starts))]
            columns += [pa.array(digests, pa.string()), pa.ListArray.from_arrays(starts.astype(np.int32), links)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *columns], ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")
    )
    return rows.mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every different link with its count over all documents, and whether no id is linked to its second id more often."""
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link").count(), "link-counts")
    second = F.col("link").bitwiseAND(2**32 - 1)
    most = counts.groupBy(second.alias("b")).agg(F.max("count").alias("most"))  # one row per id of the second vocabulary
    joined = counts.withColumn("b", second).join(F.broadcast(most), "b")
    return joined.select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def score_alignments(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` rows with n_links, n_best (links that are their second id's most frequent) and count_sum."""
    counts = saved(link_counts(aligned), "link-scores")
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.broadcast(counts.filter(F.col("count") * frequent > total))
    # A document's links are summed where they are read.
    looked_up = aligned.select("row", F.explode("links").alias("link")).join(often, "link", "left")
    rare = looked_up.filter("count is null").select("row", "link")
    scored = looked_up.filter("count is not null").unionByName(rare.join(counts, "link"))
    sums = scored.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("count").alias("count_sum"))
    joined = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links").join(sums, "row", "left")
    return joined.fillna(0, ["n_best", "count_sum"])


def document_alignments(spark, folder: str) -> DataFrame:
    """For every document: how a byte-level vocabulary and a sentence-piece vocabulary align on it."""
    aligned = saved(align_documents(spark.read.parquet(f"{folder}/documents.parquet")), "aligned-tokens")
    return score_alignments(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
