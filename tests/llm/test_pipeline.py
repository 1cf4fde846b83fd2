from __future__ import annotations

import corpus_pipeline
from tests.conftest import folder


def test_stages_end_in_token_ids(spark):
    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet")
    filtered = docs
    for name, work in corpus_pipeline.STAGES[:3]:
        kept = work(spark, filtered, folder("odd")).persist()
        assert kept.schema == docs.schema and 0 < kept.count() < filtered.count(), name
        assert kept.join(filtered, "doc_id", "left_anti").isEmpty()
        filtered = kept
    encoded = corpus_pipeline.run(spark, folder("odd"))
    assert encoded.columns == ["doc_id", "source", "token_ids"]
    assert encoded.join(filtered, "doc_id", "left_anti").isEmpty() and not encoded.isEmpty()
