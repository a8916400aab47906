"""Documents that share an id, or have none, are told apart by their texts."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int) -> str:
    rng = random.Random(seed)  # words of no meaning, made up for this test
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(90)) + "."


def test_pipeline_keeps_clean_documents_without_an_own_id(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    near = _text(5) + " end"
    rows = [(None, _text(1)), (None, _text(2)), (None, _text(2)), (7, _text(3)), (7, _text(4)), (7, "short"), (8, _text(5)), (9, near), (None, _text(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = corpus_pipeline.quality_rules(spark, docs, scratch)
    assert sorted(map(str, good.collect())) == sorted(map(str, docs.where("text <> 'short'").collect()))
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.near_duplicates(spark, good, scratch).collect()}
    assert kept == {(None, _text(1)), (None, _text(2)), (7, _text(3)), (7, _text(4)), (8, _text(5))}
