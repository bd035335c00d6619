"""The pipeline from raw documents to training pieces, on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_encodes(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved_table(stage(spark, kept, root))
        assert kept.columns == docs.columns, name
        counts.append(kept.count())
    assert counts[0] >= counts[1] >= counts[2] > 0.6 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, root)
    assert pieces.where("size(pieces) > 0").count() == kept.where("text != ''").count()


def test_columns_named_like_those_of_a_stage_survive(spark):
    text = "One made-up sentence of this test. Another one that follows it. And a third one to end with."
    docs = spark.createDataFrame([(1, text, "a", 5, "s"), (2, text + " More.", "b", 6, "t")], "doc_id long, text string, source string, mix int, spans string")
    for stage in (corpus_pipeline.fresh_passages, corpus_pipeline.mixed_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {(r.doc_id, r.mix, r.spans) for r in kept.collect()} <= {(1, 5, "s"), (2, 6, "t")}
