"""The corpus operators over the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.byte_bpe import encode_digests
from chronicle.llm.embedding_classes import embedding_classes
from chronicle.llm.html_text import extract_main_text
from chronicle.llm.language_id import identify_languages
from chronicle.llm.line_labels import judge_quality
from chronicle.llm.near_duplicates import near_duplicate_classes
from chronicle.llm.packing import pack_documents
from chronicle.llm.passage_dedup import repeated_byte_digests
from chronicle.llm.paths import table
from chronicle.llm.phrase_mining import collocations
from chronicle.llm.secrets_scan import find_secrets
from chronicle.llm.sharding import place_in_shards
from chronicle.llm.topk_search import top_k_search


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding, components taken as 256ths."""
    return top_k_search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document go in training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 8 shards."""
    return place_in_shards(table(spark, data_dir, "documents"), shards=8)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    return find_secrets(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to."""
    return encode_digests(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_byte_digests(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every embedding among those of its label."""
    return embedding_classes(table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return collocations(table(spark, data_dir, "documents"))
