"""Removes passages that an earlier document, or the same one, already holds.

A window is WINDOW consecutive words. Every word inside a window whose words
also occur earlier (smaller doc_id, or earlier in the same document) goes.

Comparing all windows would shuffle one row per word of the corpus. Instead,
shorter anchors are hashed only at positions that lie in a difference cover
modulo PERIOD: for any two positions there is a shift below PERIOD that takes
both into the cover. So two equal windows always share an anchor that both
documents hash. Only windows around anchors that repeat are then compared in
full. Neighbouring windows travel as one row: each window is sent to the
smallest hash of the word triples in it, which neighbours mostly share.

Defined cases: null texts have no words; texts shorter than a window stay
whole; documents without a doc_id have no place in the order, so they keep all
words and take none from others; rows that repeat doc_id and text get equal
results, and rows that share a doc_id but not the text lose the words at the
places where either loses them; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factflow.llm.tables import saved
from factflow.session import ship_by_value

WINDOW = 20
# A difference cover: the differences of its members are all residues of PERIOD.
PERIOD = 13
COVER = (0, 1, 3, 9)
# An anchor within reach of every shift still lies inside the window.
ANCHOR = WINDOW - PERIOD + 1
PIVOT = 3

# Random odd multipliers, one for each place in a run of words.
_FACTORS = np.random.default_rng(WINDOW).integers(0, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, given the words' hashes."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _FACTORS[i]
    return total


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover at which an anchor starts, and the anchors' hashes."""
    hashes = run_hashes(words, ANCHOR) if len(words) >= WINDOW else words[:0]
    at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    return at, hashes[at]


def windows_around(places: np.ndarray, n_words: int) -> np.ndarray:
    """Starts of all windows that contain an anchor at one of ``places``."""
    starts = np.unique(places[:, None] - np.arange(PERIOD))
    return starts[(starts >= 0) & (starts <= n_words - WINDOW)]


def first_windows(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` parted into the first window of each kind in this document, and the later ones."""
    first = np.zeros(len(starts), bool)
    first[np.unique(run_hashes(words, WINDOW)[starts], return_index=True)[1]] = True
    return starts[first], starts[~first]


def window_runs(words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(pivot hash, first start, window hashes) for runs of neighbouring windows that share a pivot."""
    if not len(starts):
        return
    triples = np.lib.stride_tricks.sliding_window_view(run_hashes(words, PIVOT), WINDOW - PIVOT + 1)[starts]
    pivots = starts + triples.argmin(axis=1)
    keys = triples.min(axis=1).view(np.int64)
    hashes = run_hashes(words, WINDOW)[starts].view(np.int64)
    breaks = np.flatnonzero((np.diff(pivots) != 0) | (np.diff(starts) != 1)) + 1
    for first, end in zip([0, *breaks], [*breaks, len(starts)], strict=True):
        yield int(keys[first]), int(starts[first]), hashes[first:end]


def without_windows(words: list[bytes], starts: np.ndarray) -> list[bytes]:
    """The words that no window starting at one of ``starts`` covers."""
    edges = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    kept = np.cumsum(edges)[: len(words)] == 0
    return [words[i] for i in np.flatnonzero(kept)]


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """(doc_id, places) of the anchors that occur more than once in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(word_hashes((t.as_py() or b"").split())) for t in batch.column(1)]
            doc_id = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found])))
            at, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), doc_id, pa.array(at.astype(np.int32))], ["hash", "doc_id", "place"]
            )

    places = texts.mapInArrow(run, "hash long, doc_id long, place int")
    alike = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    repeated = places.withColumn("n", alike).filter("n > 1")
    return repeated.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def later_windows(texts: DataFrame, anchored: DataFrame) -> DataFrame:
    """(doc_id, starts) of the windows whose words occur earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(*batch.columns, strict=True):
                words = word_hashes((text.as_py() or b"").split())
                starts, repeats = first_windows(words, windows_around(places.values.to_numpy(), len(words)))
                rows.extend((key, doc_id.as_py(), start, hashes) for key, start, hashes in window_runs(words, starts))
                # Windows that this document already holds need no comparison; any task may take them.
                rows.extend((doc_id.as_py() ^ start, doc_id.as_py(), start, [None]) for start in repeats.tolist())
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["pivot", "doc_id", "start", "hashes"]
            )

    runs = texts.join(anchored, "doc_id").select("doc_id", "text", "places")
    runs = runs.mapInArrow(run, "pivot long, doc_id long, start int, hashes array<long>").repartition("pivot")
    each = runs.select("pivot", "doc_id", "start", F.posexplode("hashes").alias("step", "hash"))
    each = each.select("pivot", "hash", "doc_id", (F.col("start") + F.col("step")).alias("start"))
    # Rows with equal doc_id and start are copies of a row, not earlier text.
    order = F.rank().over(Window.partitionBy("pivot", "hash").orderBy("doc_id", "start"))
    later = each.withColumn("order", order).filter("order > 1 or hash is null")
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text, the kept words joined by spaces."""
    ship_by_value(sys.modules[__name__])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    placed = texts.filter("doc_id is not null")
    anchored = saved(repeated_anchors(placed), "repeated-anchors")
    later = later_windows(placed, anchored)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept_text = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or b"").split()
                kept = without_windows(words, starts.values.to_numpy()) if starts.is_valid else words
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                kept_text.append(b" ".join(kept))
            columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns[:2], columns[2].cast(pa.string(), safe=False)], ["doc_id", "n_words", "n_removed", "kept_text"]
            )

    marked = texts.join(later, "doc_id", "left").select("doc_id", "text", "starts")
    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def passages_removed(spark, folder: str) -> DataFrame:
    """For every document: its words, how many lie in repeated passages, and a digest of the rest."""
    cut = cut_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
