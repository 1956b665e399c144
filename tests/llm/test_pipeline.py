from __future__ import annotations

from ledgerloom.llm.shared import save


def test_stages_hand_on_documents(spark, sf_dir):
    from corpus_pipeline import STAGES, run

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), "test_pipeline")
        assert docs.columns == columns
        assert 0 < docs.count() <= left, name
        left = docs.count()
    packed = run(spark, sf_dir)
    assert packed.select("doc_id").distinct().count() == left
