"""The stages from raw documents to tokens on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline
from texts import documents


def test_documents_without_labels_stay(spark, scratch_dir):
    docs = documents(spark, ["some text", "123 456", None, "", "été", "你好"], 0).selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {0, 4, 5}
