from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, odd_docs, no_docs):
    docs, left = odd_docs, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name != "pack":
            assert docs.columns == odd_docs.columns
        left[name] = {r.doc_id for r in docs.collect()}
    assert {9, 13} <= left["quality"] and 0 not in left["quality"]
    assert 5 in left["near_duplicates"] and 6 not in left["near_duplicates"]
    assert left["repeated_passages"] == left["near_duplicates"]
    assert left["pack"] == left["mix"] and 13 in left["pack"]


def test_no_documents(spark, no_docs):
    docs = no_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
