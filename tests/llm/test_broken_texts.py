"""Texts with bytes that are not UTF-8 fail no operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from factflow.llm import benchmark_scan, packing, repeated_passages, token_counts
from tests.llm.corpus import table, words


def test_broken_bytes(spark):
    passage = " ".join(words(5, 12))
    docs = table(spark, [(1, "fine"), (2, passage), (3, f"broken {passage}")])
    # Deliberately corrupted for the test: 0xFF never occurs in UTF-8.
    broken = F.concat(F.lit(b"\xff "), F.col("text").cast("binary")).cast("string")
    docs = docs.withColumn("text", F.when(F.col("doc_id") == 3, broken).otherwise(F.col("text")))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.doc_id for r in token_counts.count_tokens(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in packing.pack_documents(docs).select("doc_id").collect()} == {1, 2, 3}
    assert {r.doc_id for r in benchmark_scan.benchmark_hits(docs, benchmark).filter("size(hit_words) = 12").collect()} == {2, 3}
    assert benchmark_scan.drop_contaminated(docs, benchmark).select("doc_id").collect() == [(1,)]
    cut = repeated_passages.cut_repeated_passages(docs).select("doc_id", "n_words", F.hex("kept_text").alias("kept")).collect()
    assert {r.doc_id: r.n_words for r in cut} == {1: 1, 2: 12, 3: 14}
    assert next(r.kept for r in cut if r.doc_id == 3).startswith("FF20")
