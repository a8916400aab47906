"""From raw documents to packed training sequences, one stage after another.

Every stage is written as Parquet in the shared folder and read again, so a lost executor costs no more than
the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.line_labels import good_documents
from chronicle.llm.near_duplicates import near_duplicate_classes
from chronicle.llm.packing import pack_documents
from chronicle.llm.passage_dedup import without_earlier_passages
from chronicle.llm.paths import table
from chronicle.llm.secrets_scan import redact_secrets
from chronicle.session import ensure_checkpoint_dir, shared_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their text now has it."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words in content lines; the others go."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id.

    Different texts that share an id are documents of their own.  A row without an id stays unless its text
    repeats, and so does a text without a word.
    """
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    has_word = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    wordless = rows.where(~has_word).select("doc_id", "text_hash")
    texts = rows.where(has_word).groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.first("text").alias("text")).checkpoint()
    named = texts.where("doc_id IS NOT NULL")
    classes = near_duplicate_classes(named.select(F.col("text_hash").alias("doc_id"), "text")).select(F.col("doc_id").alias("text_hash"), "class_id")
    first = named.select("text_hash", "doc_id").join(classes, "text_hash").groupBy("class_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    kept = first.select("first.*").unionByName(texts.where("doc_id IS NULL").select("doc_id", "text_hash")).unionByName(wordless)
    # A hash of the id has a value for rows without one, too.
    kept = kept.select(F.xxhash64("doc_id").alias("id_hash"), "text_hash").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"), F.xxhash64("text").alias("text_hash"))
    return keyed.dropDuplicates(["id_hash", "text_hash"]).join(kept, ["id_hash", "text_hash"], "left_semi").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier; a document of which nothing is left goes."""
    return _with_length(without_earlier_passages(docs)).where("length(text) > 0")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every credential masked."""
    return _with_length(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of every document go in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the last one's result."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
