"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_narrows_the_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(
            stage(spark, docs, tiny).collect(), docs.schema)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.select("doc_id").distinct().count() == before
