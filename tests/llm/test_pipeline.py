"""The corpus pipeline over the smallest documents, and over odd ones."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import frame, odd_texts, sentences


def test_stages_keep_columns_and_drop_rows(spark, small_dir, scratch_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch_dir, "stages", name)
        stage(spark, docs, small_dir).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns and 0 < after.count() <= left
        assert after.join(docs, "doc_id", "left_anti").isEmpty()
        docs, left = after, after.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).filter("lossless").count() == left


@pytest.mark.parametrize("kept", [True, False], ids=["odd rows", "no rows"])
def test_odd_rows_and_clashing_columns(spark, scratch_dir, kept):
    """Columns named like those that the stages make for themselves pass through unchanged."""
    folder = os.path.join(scratch_dir, f"odd-{kept}")
    copy = sentences(4, 90)
    taken = ["text_key", "label", "score", "component_id", "repeated", "n_hit", "node", "key", "quality", "item_id"]
    docs = frame(spark, [*odd_texts(), copy, copy]).filter(F.lit(kept))
    docs = docs.unionByName(docs.filter("doc_id = 5")).select("*", *(F.lit(name).alias(name) for name in taken))
    docs.write.parquet(f"{folder}/documents.parquet")
    # with labels of one class only, no document is likelier bad than good
    spark.createDataFrame([(5, 1, 0), (8, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    passage = " ".join(sentences(2, 30_000).split()[20_000:20_012])
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        after = spark.read.parquet(f"{folder}/{name}")
        assert after.columns == docs.columns
        docs = after
    rows = docs.collect()
    assert all(row[name] == name for row in rows for name in taken)
    # 0 comes twice and has no text; 5 comes twice and has copies 6 and 7; 8 holds the passage; 15 is a copy of 14
    assert Counter(row.doc_id for row in rows) == (Counter([0, 0, 1, 2, 3, 4, 5, 9, 10, 11, 12, 13, 14, None]) if kept else {})
    assert corpus_pipeline.run(spark, folder).count() == len(rows)
