"""Finds passages of test questions and answers in documents.

Texts are reduced to lower-case words of digits, a-z and non-ASCII characters.
Every run of WINDOW words of a benchmark item is a pattern; an item with fewer
words is one pattern. An Aho-Corasick automaton over word numbers holds all
patterns, so a document is read once however many there are, and matches begin
and end at words. Matched words are mapped back to characters of the original.

The automaton is broadcast, so its size is bounded: patterns are dealt into
blocks of about BLOCK_PATTERNS, and documents pass through one block's
automaton after another. Usual benchmarks fit in one block.

Defined cases: null texts have no words; an item without words has no pattern;
items with a null item_id count as one item with an empty name; rows that
repeat a doc_id are scanned each on its own; empty tables give empty results
or clean documents.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.llm.tables import saved, wrapped
from factflow.session import ship_by_value

WINDOW = 10
BLOCK_PATTERNS = 200_000

# A-Z to a-z; ASCII characters other than letters and digits to a space.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLDED).split()


def windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """The patterns of one benchmark item."""
    own = words(text)
    return {b" ".join(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


class Scanner:
    """An automaton over the patterns' word numbers."""

    def __init__(self, patterns: dict[bytes, list[str]]):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, items in patterns.items():
            # 0 stands for any word that no pattern has.
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in pattern.split())
            self.automaton.add_word(key, (len(key), items))
        self.automaton.make_automaton()

    def hits(self, own: list[bytes]) -> tuple[set[int], set[str]]:
        """Places of the words inside matches, and the items matched."""
        places, items = set(), set()
        if own and self.numbers:
            for end, (size, names) in self.automaton.iter(tuple(map(self.numbers.get, own, repeat(0)))):
                places.update(range(end - size + 1, end + 1))
                items.update(names)
        return places, items


def spans(text: str, places: list[int]) -> list[dict[str, int]]:
    """Runs of neighbouring words as character positions in the original text."""
    found = []
    at = [m.span() for m in _WORD.finditer(text)] if places else []
    for i, place in enumerate(places):
        if i and places[i - 1] == place - 1:
            found[-1]["end"] = at[place][1]
        else:
            found.append({"start": at[place][0], "end": at[place][1]})
    return found


def pattern_blocks(benchmark: DataFrame, block_patterns: int = BLOCK_PATTERNS) -> Iterator[dict[bytes, list[str]]]:
    """All patterns with their items, a bounded block at a time."""
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, w) for item, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) for w in windows(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["item", "pattern"]
            )

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.make_valid_utf8("text").alias("text"))
    patterns = saved(items.mapInArrow(run, "item string, pattern binary"), "benchmark-patterns")
    blocks = max(1, -(-patterns.count() // block_patterns))
    for block in range(blocks):
        found = defaultdict(list)
        for item, pattern in patterns.filter(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block).collect():
            found[bytes(pattern)].append(item)
        yield dict(found)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_patterns: int = BLOCK_PATTERNS) -> DataFrame:
    """Per document: doc_id, n_words, hit_words (places), items found, and spans in the original text."""
    schema = (
        "doc_id long, text string, n_words long, hit_words array<int>, items array<string>, "
        "spans array<struct<start:int,end:int>>"
    )
    names = ["doc_id", "text", "n_words", "hit_words", "items", "spans"]
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]

    def scan(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = Scanner(block.value)
            for batch in batches:
                columns = ([], [], [], [])
                for text, places, items in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                    text = text.as_py() or ""
                    own = words(text)
                    new_places, new_items = scanner.hits(own)
                    places = sorted(new_places.union(places.as_py()))
                    row = (len(own), places, sorted(new_items.union(items.as_py())), spans(text, places))
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names)

        return run

    hits = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
    )
    for patterns in pattern_blocks(benchmark, block_patterns):
        block = docs.sparkSession.sparkContext.broadcast(patterns)
        hits = hits.select("doc_id", "text", "hit_words", "items").mapInArrow(scan(block), schema)
    return hits.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_patterns: int = BLOCK_PATTERNS) -> DataFrame:
    """The documents in which no benchmark passage occurs, unchanged."""

    def clean(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = Scanner(block.value)
            for batch in batches:
                yield batch.filter(pa.array([not scanner.hits(words(text.as_py()))[0] for text in batch.column(1)], pa.bool_()))

        return run

    rows = wrapped(docs, text=F.make_valid_utf8("text"))
    for patterns in pattern_blocks(benchmark, block_patterns):
        rows = rows.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(patterns)), rows.schema)
    return rows.select("row.*")


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and a digest of the items found."""
    hits = benchmark_hits(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return hits.select(
        "doc_id", "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
