"""The whole pipeline over a small table and over an empty one."""

import os

import corpus_pipeline
from tests.conftest import tables


def test_stages_keep_columns_and_shrink(spark, workdir):
    docs = spark.read.parquet(os.path.join(tables("odd"), "documents.parquet"))
    n, ids = docs.count(), docs.select("doc_id").distinct()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = os.path.join(workdir, str(k))
        stage(spark, docs, tables("odd")).write.parquet(out)
        after = spark.read.parquet(out)
        assert after.select("doc_id").exceptAll(ids).where("doc_id IS NOT NULL").join(ids, "doc_id", "left_anti").count() == 0
        if name != "BPE encoding":
            assert after.columns == docs.columns
        if k < 3:
            assert 0 < after.count() < n
        docs, n = after, after.count()
    assert docs.where("token_ids IS NULL").count() == 0


def test_empty_table(spark, workdir):
    docs = spark.read.parquet(os.path.join(tables("odd"), "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables("odd"))
        assert docs.count() == 0
