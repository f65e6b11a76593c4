"""The whole corpus preparation on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_some_documents(spark, small_dir):
    docs = start = corpus_pipeline.table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert after.columns == start.columns
        assert 0.7 * docs.count() <= after.count() <= docs.count()
        docs = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.where("size(ids) > 0").count() == docs.count()


def test_odd_and_empty_tables_run_through(spark, odd_docs, no_docs, small_dir, tmp_path):
    for name, docs in (("odd", odd_docs), ("empty", no_docs)):
        folder = tmp_path / name
        docs.write.parquet(f"{folder}/documents.parquet")
        for other in ("labels", "benchmark"):
            spark.read.parquet(f"{small_dir}/{other}.parquet").write.parquet(f"{folder}/{other}.parquet")
        found = corpus_pipeline.run(spark, str(folder)).collect()
        # Only copies go: 1 has no text, as the empty 0, and 11 has that of 10.
        assert {r.doc_id for r in found} == {r.doc_id for r in docs.collect()} - {1, 11}
