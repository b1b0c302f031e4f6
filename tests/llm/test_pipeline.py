from __future__ import annotations

import os

import corpus_pipeline
from ledgerflow.llm import byte_bpe


def test_texts_without_any_language_label_stay(documents, spark):
    docs = documents([(1, "some words", None, "web"), (2, "слова", None, "web"), (3, "12 !", None, "web"), (4, None, None, "web")])
    assert {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 2}


def test_pipeline_encodes_what_the_stages_keep(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len({r["doc_id"] for r in rows}) > 0.5 * len(docs)
    bpe = byte_bpe.default_bpe()
    for row in rows[:20]:
        assert bpe.decode(byte_bpe.np.array(row["ids"])).decode() == docs[row["doc_id"]]
