import os

import corpus_pipeline


def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    out = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) < set(out.columns)
    ids = [r["doc_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
    leaks = corpus_pipeline.decontamination.find_leaks(out, spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")))
    assert leaks.count() == 0
