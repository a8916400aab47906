"""Columns of the documents keep their values, also under names that a stage might use itself."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ("id_hash", "text_hash", "_id_hash", "_text_hash", "row", "class_id")


def test_near_duplicate_stage_keeps_columns_of_any_name(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (2, "four five six")], "doc_id long, text string")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in NAMES])
    kept = corpus_pipeline.near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(docs.distinct().collect())
