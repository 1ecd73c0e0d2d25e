"""Text quality by an additive model whose terms are lookup tables.

The score's log odds are a sum of one table per feature and one per chosen
pair of features (a generalised additive model with pairwise interactions; Lou
et al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013).
Shallow trees learn the tables: they are boosted feature by feature, in turn,
each fitted to what the others leave unexplained. Scoring a text is binning its
features and adding up table entries.

Features describe the whole text and are the only input of a score. The model
is fitted on the driver, on at most TRAINING_ROWS labelled documents.

Defined cases: null and empty texts are scored like any other, as texts
without words; labels that are null are left out, repeated ones count as often
as they occur; without any labels every score is 0.5; an empty table gives an
empty result.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.llm.tables import saved, wrapped
from factflow.session import ship_by_value

# The fit sees at most this many labelled documents, chosen by a hash of doc_id.
TRAINING_ROWS = 50_000
BINS = 64
PAIR_BINS = 16
ROUNDS = 120
PAIRS = 8
PAIR_ROUNDS = 40
DEPTH = 2
RATE = 0.15
RIDGE = 5.0

FEATURES = (
    "words", "word_length", "upper", "digits", "symbols", "exclamations", "bars", "non_ascii",
    "distinct_words", "top_word", "doubled_words", "lines", "distinct_lines", "punctuated_words",
)
_UPPER, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,!|"])


def features(text: bytes) -> list[float]:
    """The values of FEATURES for one text."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    counts = Counter(words)
    n, size = max(1, len(words)), max(1, len(text))
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        letters[_UPPER].sum() / size,
        letters[_DIGITS].sum() / size,
        letters[_SYMBOLS].sum() / size,
        letters[ord("!")] / n,
        letters[ord("|")] / n,
        letters[128:].sum() / size,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(lines) / n,
        len(set(lines)) / len(lines),
        (letters[ord(".")] + letters[ord(",")]) / n,
    ]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree's value for each cell of a grid, from the sums in its cells."""
    g, h = gradient.sum(), weight.sum()
    best, cut = g * g / (h + RIDGE) + 1e-9, None
    for axis in (0, 1) if depth else ():
        left_g, left_h = (x.sum(axis=1 - axis).cumsum()[:-1] for x in (gradient, weight))
        gain = left_g**2 / (left_h + RIDGE) + (g - left_g) ** 2 / (h - left_h + RIDGE)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, g / (h + RIDGE))
    axis, at = cut
    halves = zip(np.split(gradient, [at], axis), np.split(weight, [at], axis), strict=True)
    return np.concatenate([shallow_tree(*half, depth - 1) for half in halves], axis)


class Term(NamedTuple):
    """A lookup table over one feature's bins, or over the coarser bins of two."""

    first: int
    second: int | None
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        if self.second is None:
            return bins[:, self.first]
        coarse = bins[:, [self.first, self.second]] // (BINS // PAIR_BINS)
        return coarse[:, 0] * PAIR_BINS + coarse[:, 1]


class Model(NamedTuple):
    """Bin edges of each feature, the log odds without features, and the terms."""

    edges: list[np.ndarray]
    base: float
    terms: list[Term]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T, strict=True)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        odds = np.full(len(values), self.base)
        for term in self.terms:
            odds += term.table.ravel()[term.cells(bins)]
        return 1 / (1 + np.exp(-odds))


def sums(term: Term, cells: np.ndarray, y: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients and weights of the log loss, summed in the term's cells."""
    p = 1 / (1 + np.exp(-odds))
    shape, n = term.table.shape, term.table.size
    return np.bincount(cells, y - p, n).reshape(shape), np.bincount(cells, p * (1 - p), n).reshape(shape)


def boost(terms: list[Term], bins: np.ndarray, y: np.ndarray, odds: np.ndarray, rounds: int) -> None:
    """Improves the terms' tables and the rows' log odds in place, one term after the other."""
    cells = [term.cells(bins) for term in terms]
    for _ in range(rounds):
        for term, at in zip(terms, cells, strict=True):
            step = RATE * shallow_tree(*sums(term, at, y, odds), DEPTH)
            term.table[...] += step
            odds += step.ravel()[at]


def fit(values: np.ndarray, y: np.ndarray) -> Model:
    """A model of P(y = 1) given feature values, one row each."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(v, quantiles)) if len(v) else np.array([]) for v in values.T]
    model = Model(edges, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), [])
    if not 0 < y.sum() < len(y):
        return model
    bins, odds = model.bins(values), np.full(len(y), model.base)
    single = [Term(i, None, np.zeros((BINS, 1))) for i in range(values.shape[1])]
    boost(single, bins, y, odds, ROUNDS)

    def gain(pair: Term) -> float:
        """How much of the remaining error a table for the pair could explain."""
        g, h = sums(pair, pair.cells(bins), y, odds)
        return float((g**2 / (h + RIDGE)).sum())

    pairs = [Term(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in combinations(range(values.shape[1]), 2)]
    pairs = sorted(pairs, key=gain, reverse=True)[:PAIRS]
    boost(pairs, bins, y, odds, PAIR_ROUNDS)
    return model._replace(terms=single + pairs)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) with the values of FEATURES as an array."""
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, features array<double>")


def fit_quality(described: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """A model fitted on the labelled documents that are not held out."""
    known = labels.filter("quality is not null").select("doc_id", "quality")
    rows = described.filter(~held_out(F.col("doc_id"))).join(known, "doc_id")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id").select("features", "quality").limit(training_rows).toArrow()
    values = np.array(sample.column(0).to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(values, sample.column(1).to_numpy().astype(float))


def score_texts(described: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) from the documents' features."""
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, unchanged."""
    model = fit_quality(saved(text_features(docs), "text-features"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(text.as_py() or b"") for text in batch.column(1)])
            yield batch.filter(pa.array(model.score(values.reshape(-1, len(FEATURES))) >= least))

    rows = wrapped(docs, text=F.col("text").cast("binary"))
    return rows.mapInArrow(run, rows.schema).select("row.*")


def document_quality(spark, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept from the fit."""
    described = saved(text_features(spark.read.parquet(f"{folder}/documents.parquet")), "text-features")
    scores = score_texts(described, fit_quality(described, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
