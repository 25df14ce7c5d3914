"""The corpus pipeline over a small stored corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from corpora import DOCS, odd_rows, prose


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    quoted = prose(900, 12)
    rows = odd_rows() + [(100 + i, prose(300 + i, 60), "b") for i in range(30)] + [(200, f"{prose(901, 40)} {quoted}", "a")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id int, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, quoted)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = None
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "source"], name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert (200 in ids) == (k < 2) and set(range(100, 130)) <= ids
    assert 2 not in ids and {1, 4, 5, 9, None} <= ids
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "source", "mix_shard"} == set(mixed.columns) and mixed.count() > 30
