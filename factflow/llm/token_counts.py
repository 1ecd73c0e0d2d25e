"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other counts than training sees, because
tokens do not stop at section borders. Here a document is encoded once, the
tokens' spans are laid over its text, and each section counts its tokens. The
spans are sorted, so a section's count is the difference of two binary
searches. A token that crosses a border is allocated by a rule:

- ``first``: to the section that holds its first byte,
- ``last``: to the section that holds its last byte,
- ``share``: to every section, in proportion to the bytes it holds.

Sections may leave gaps and may overlap; each is counted on its own.

Defined cases: a null text counts as an empty one, whose only line is empty;
a null list of sections gives no rows; bounds beyond the text are moved to its
end; bytes that are not UTF-8 count as replacement characters; an empty table
gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.llm import tokens
from factflow.session import ship_by_value

RULES = ("first", "last", "share")


def line_bounds(text: str) -> np.ndarray:
    """The lines of a text as (start, end) in characters, each with its line break."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.stack([np.concatenate(([0], ends[:-1])), ends], axis=1)


def given_bounds(sections: list[dict]) -> np.ndarray:
    return np.array([(s["start"], s["end"]) for s in sections], np.int64).reshape(-1, 2)


def section_counts(sizes: np.ndarray, text: bytes, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of the sections with the character bounds (n, 2), given the tokens' sizes in bytes."""
    raw = np.frombuffer(text, np.uint8)
    # Where each character starts, and the end of the text.
    characters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    at = characters[np.clip(bounds, 0, len(characters) - 1)]
    edges = np.concatenate(([0], np.cumsum(sizes)))
    if rule == "share":
        before = np.interp(at, edges, np.arange(len(edges)))
    else:
        before = np.searchsorted(edges[:-1] if rule == "first" else edges[1:] - 1, at)
    return (before[:, 1] - before[:, 0]).astype(float)


def count_tokens(docs: DataFrame, sections: str | None = None, rule: str = "first", tokenizer: str | None = None) -> DataFrame:
    """One row per section: doc_id, section (from 0), start, end and tokens.

    ``sections`` names a column of ``docs`` with an array of (start, end) in
    characters; without it, the sections are the text's lines. ``tokens`` is a
    double, and whole unless the rule is ``share``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ship_by_value(sys.modules[__name__], tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.Encoder(tokenizer or tokens.default_tokenizer())
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            bounds = [given_bounds(x.as_py() or []) for x in batch.column(2)] if sections else [*map(line_bounds, texts)]
            counts = [
                section_counts(encoder.token_bytes[encoder.encode(text)], text.encode(), own, rule)
                for text, own in zip(texts, bounds, strict=True)
            ]
            section = np.concatenate([np.arange(len(own)) for own in bounds])
            doc_id = batch.column(0).take(pa.array(np.repeat(np.arange(len(texts)), [len(own) for own in bounds])))
            start, end = np.concatenate(bounds).T
            columns = [section.astype(np.int32), start.astype(np.int32), end.astype(np.int32), np.concatenate(counts)]
            yield pa.RecordBatch.from_arrays(
                [doc_id, *map(pa.array, columns)], ["doc_id", "section", "start", "end", "tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"), *([F.col(sections)] if sections else []))
    return rows.mapInArrow(run, "doc_id long, section int, start int, end int, tokens double")


def line_token_counts(spark, folder: str) -> DataFrame:
    """Tokens of every line of every document; a token over a line's end counts for the line it starts in."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
