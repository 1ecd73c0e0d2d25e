"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, row string, digest string, key long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ré", "so") for b in ("ban", "dor", "fel", "gim", "hus", "jav", "pol")]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], parts: int = 3) -> DataFrame:
    """Documents with the given texts, and extra columns named like the operators' own."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(doc_id, text, f"row {doc_id}", "x", 7) for doc_id, text in pairs]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, copies with other white space, repeated rows."""
    base = " ".join(words(1, 60))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, base), (5, base.replace(" ", "\n", 3)), (6, base), (6, base),
        (7, " ".join(words(2, 30_000))), (8, base + " extra"), (9, "one"), (10, "ONE"), (11, "é è ü  x"), (None, base), (None, "alone"),
    ]
