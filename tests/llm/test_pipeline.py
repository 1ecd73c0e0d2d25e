"""The corpus pipeline drops what each stage is for and packs the rest."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import words
from tests.llm.test_quality import made_up_text


def test_all_stages(spark, scratch_dir):
    texts = {i: made_up_text(i) for i in range(400)}
    good = [i for i in texts if i % 8 > 2]
    passage = " ".join(words(9999, 30))
    texts |= {1003: texts[3], 1004: texts[4].replace(" ", "  ", 1), 1005: f"{texts[5]} {passage}", 1006: None, 1007: ""}
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i in good)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    rows = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = [set(texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = rows.columns
        rows = stage(spark, rows, scratch_dir)
        assert sorted(rows.columns) == sorted(columns)
        left.append({r.doc_id for r in rows.collect()})
    assert len(left[1] & set(good)) > 0.95 * len(good) and len(left[1] - set(good)) < 20
    assert not left[2] & {1003, 1004}
    assert left[1] >= left[2] >= left[3] >= left[4]
    assert 1005 not in left[4]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == left[4]
