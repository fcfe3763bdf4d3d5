"""The pipeline on the odd sample: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import corpus_pipeline
from encore.llm.storage import stored
from encore.session import read_table


def test_every_stage_returns_documents_and_the_last_packs_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, None, None, None, None), (None, "a b", "xx", "s", 3)], docs.schema))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("doc_id IS NOT NULL").count() == docs.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == before


def test_copies_at_a_similarity_of_082_are_dropped(spark):
    words = [f"w{k}" for k in range(160)]
    texts = [" ".join(words), " ".join(words[:70] + [f"n{k}" for k in range(11)] + words[81:]), "another text"]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)],
                                 "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]
