"""The corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_decisions_hold(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, tables)
        assert kept.columns == docs.columns, name
        left = spark.createDataFrame(kept.collect(), docs.schema)
    assert 0 < left.count() < docs.count()
    done = corpus_pipeline.STAGES[-1][1](spark, left, tables).collect()
    assert len(done) == left.count() and all(r.restored and r.n_tokens == len(r.ids) for r in done)
