"""Star schema whose facts refer to their dimensions by single-column keys, for BI tools that relate tables so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.functions import null_safe_equal
from chronicle.plans.overview import dim_stratification, dim_topic, fact_chronic_disease
from chronicle.sinks import publish_table, read_published

TOPIC, STRATIFICATION = ["Topic", "Question"], ["StratificationCategory", "Stratification"]


def _publish_keyed(dimension: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Publish the dimension with a number for each row; the written numbers are the ones that count."""
    publish_table(dimension.withColumn(key, F.monotonically_increasing_id()), folder, name)
    return read_published(dimension.sparkSession, folder, name)


def _with_key(facts: DataFrame, dimension: DataFrame, texts: list[str], key: str) -> DataFrame:
    """The facts with the dimension's key in place of its texts; NULL is a text of its own."""
    kept = [F.col(f"f.{c}") for c in facts.columns if c not in texts]
    return facts.alias("f").join(dimension.alias("d"), null_safe_equal("f", "d", texts)).select(*kept, F.col(f"d.{key}"))


def publish_keyed_star(obs: DataFrame, folder: str) -> None:
    """Publish ``keyed_dim_topic``, ``keyed_dim_stratification`` and ``keyed_fact``.

    Keys are new with every run, and the facts come last.  Every row with a value is one fact, repeated ones too.
    """
    topics = _publish_keyed(dim_topic(obs), folder, "keyed_dim_topic", "TopicKey")
    groups = _publish_keyed(dim_stratification(obs), folder, "keyed_dim_stratification", "StratificationKey")
    facts = fact_chronic_disease(obs).withColumn("LocationID", F.col("LocationID").cast("string"))
    facts = _with_key(_with_key(facts, topics, TOPIC, "TopicKey"), groups, STRATIFICATION, "StratificationKey")
    publish_table(facts, folder, "keyed_fact")


def read_keyed_star(spark: SparkSession, folder: str) -> DataFrame:
    """The published facts with the texts that their keys stand for."""
    facts, topics, groups = (read_published(spark, folder, n) for n in ("keyed_fact", "keyed_dim_topic", "keyed_dim_stratification"))
    return facts.join(topics, "TopicKey").join(groups, "StratificationKey").select(
        "Year", "LocationID", "TopicKey", *TOPIC, "StratificationKey", *STRATIFICATION, "Prevalence"
    )
