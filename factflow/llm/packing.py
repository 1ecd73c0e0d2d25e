"""Packs documents into training sequences of several lengths, almost without padding.

Each task tokenises its documents and packs them as it reads, so no text or
token is shuffled. A document's full windows become sequences at once. What is
left of it goes to the shortest tier of sequence lengths that holds it. From
the longest tier down, each sequence starts with a piece of its own tier; its
gap is filled with whole pieces of shorter tiers, and the last bit of it with
the start of a piece that is cut. Only a task's very last sequence can stay
partly empty. Sequences of one length are dealt into step groups of equal token
counts, costly ones (long pieces, whose attention cost is quadratic) evenly.

Defined cases: a null or empty text is one end-of-document token; rows that
repeat a doc_id are packed each on its own; bytes that are not UTF-8 are packed
as replacement characters; an empty table gives no pieces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.llm import tokens
from factflow.session import ship_by_value

# Sequence lengths, longest first; each is a power of two.
TIERS = (2048, 1024, 512, 256)
END_OF_DOCUMENT = 1
# Tokens of one training step of one group.
STEP_TOKENS = 131_072
# Packing starts when this many tokens wait; a task holds little more at a time.
WAITING_TOKENS = 1_000_000

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step_group long"
)
_WIDTH = 4  # bytes of an id


class Piece(NamedTuple):
    """Consecutive ids of a document, from ``start``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _WIDTH

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: at * _WIDTH], self.ids[at * _WIDTH :]
        return self._replace(ids=head), self._replace(start=self.start + at, ids=tail)


class TierPacker:
    """Collects documents and turns them into full sequences."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}
        self.full: list[list[Piece]] = []
        self.tokens = 0

    def route(self, piece: Piece) -> None:
        """To the shortest tier that holds the piece."""
        self.waiting[min(t for t in self.tiers if t >= piece.length)].append(piece)

    def add(self, document: Piece) -> None:
        self.tokens += document.length
        while document.length >= self.tiers[0]:
            window, document = document.cut(self.tiers[0])
            self.full.append([window])
        if document.length:
            self.route(document)

    def fill(self, sequence: list[Piece], room: int, tier: int) -> int:
        """Fills ``room`` from this tier and shorter ones; returns what stays empty."""
        for shorter in self.tiers[self.tiers.index(tier) :]:
            while room and self.waiting[shorter] and self.waiting[shorter][-1].length <= room:
                sequence.append(self.waiting[shorter].pop())
                room -= sequence[-1].length
        for shorter in reversed(self.tiers):
            if room and self.waiting[shorter]:
                # Every piece left is longer than the room.
                head, tail = self.waiting[shorter].pop().cut(room)
                sequence.append(head)
                self.route(tail)
                return 0
        return room

    def pack(self) -> list[list[Piece]]:
        """All full sequences; pieces that fill no sequence keep waiting."""
        sequences, self.full, self.tokens = self.full, [], 0
        for tier in self.tiers:
            while self.waiting[tier]:
                sequence = [self.waiting[tier].pop()]
                if self.fill(sequence, tier - sequence[0].length, tier):
                    for piece in sequence:
                        self.route(piece)
                    break
                sequences.append(sequence)
        return sequences

    def rest(self) -> list[Piece]:
        """What waits after ``pack``: less than the longest sequence."""
        return [piece for tier in self.tiers for piece in self.waiting[tier]]


def step_groups(sequences: list[list[Piece]], length: int) -> list[int]:
    """A group for each sequence of one length: equal sizes, attention costs dealt back and forth."""
    groups = max(1, round(len(sequences) * length / STEP_TOKENS))
    cost = [sum(p.length**2 for p in s) for s in sequences]
    group = [0] * len(sequences)
    for place, i in enumerate(sorted(range(len(sequences)), key=lambda i: -cost[i])):
        turn, at = divmod(place, groups)
        group[i] = at if turn % 2 == 0 else groups - 1 - at
    return group


def packed(documents: Iterable[tuple[int | None, bytes]], first_id: int) -> Iterator[list[tuple]]:
    """Lists of output rows for (doc_id, ids); sequences and groups are numbered from ``first_id``."""
    packer, next_sequence, next_group = TierPacker(), first_id, first_id

    def rows(sequences: list[list[Piece]], length: int) -> Iterator[tuple]:
        nonlocal next_sequence, next_group
        groups = step_groups(sequences, length)
        for sequence, group in zip(sequences, groups, strict=True):
            offset = 0
            for p in sequence:
                yield (p.doc_id, p.start, p.length, p.ids, p.doc_tokens, next_sequence, offset, length, next_group + group)
                offset += p.length
            next_sequence += 1
        next_group += max(groups, default=-1) + 1

    def by_length(sequences: list[list[Piece]]) -> list[tuple]:
        lengths = [sum(p.length for p in s) for s in sequences]
        return [r for t in TIERS for r in rows([s for s, n in zip(sequences, lengths, strict=True) if n == t], t)]

    for doc_id, ids in documents:
        packer.add(Piece(doc_id, 0, ids, len(ids) // _WIDTH))
        if packer.tokens >= WAITING_TOKENS:
            yield by_length(packer.pack())
    yield by_length(packer.pack())
    if packer.rest():
        yield list(rows([packer.rest()], TIERS[0]))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``tokenizer`` is the path of a byte-level BPE rank file that every executor can
    read; by default the one under TOKENIZER_DIR. ``ids`` holds little-endian
    unsigned 32-bit ids; each document ends with END_OF_DOCUMENT.
    """
    ship_by_value(sys.modules[__name__], tokens)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    kinds = [pa.binary() if "binary" in part else pa.int64() for part in SCHEMA.split(", ")]
    end = END_OF_DOCUMENT.to_bytes(_WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.Encoder(tokenizer or tokens.default_tokenizer())
        documents = (
            (doc_id.as_py(), encoder.encode(text.as_py() or "").tobytes() + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        for rows in packed(documents, TaskContext.get().partitionId() << 33):
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")).mapInArrow(run, SCHEMA)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed: a checksum of each piece's ids and where the piece lies."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
