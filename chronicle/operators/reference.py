"""Checks of observation rows against the location lookup and the indicator catalog.

Observation rows are first reduced to counts per distinct combination of the
checked columns (a map-side-combined aggregate), so the joins against the
lookups see one row per combination instead of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_issues(obs: DataFrame, lookup: DataFrame) -> DataFrame:
    """(LocationID, Issue, Rows): ids missing from the lookup or with another state code."""
    combos = (
        obs.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID", "LocationAbbr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ref = lookup.select("LocationID", F.col("LocationAbbr").alias("RefAbbr"), F.lit(True).alias("_known"))
    j = combos.join(ref, "LocationID", "left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(
            F.col("LocationAbbr").isNotNull() & (F.col("LocationAbbr") != F.col("RefAbbr")),
            F.lit("state_mismatch"),
        )
    )
    return (
        j.withColumn("Issue", issue)
        .where(F.col("Issue").isNotNull())
        .groupBy("LocationID", "Issue")
        .agg(F.sum("n").cast("long").alias("Rows"))
    )


def catalog_issues(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(QuestionID, Issue, Rows) for codes, topics, questions and value types off the catalog.

    The catalog is a fixed list of indicator definitions that does not grow
    with the data, so Spark's size-based broadcast applies to it.
    """
    combos = obs.groupBy("QuestionID", "Topic", "Question", "DataValueTypeID").agg(
        F.count(F.lit(1)).alias("n")
    )
    ref = catalog.select(
        "QuestionID",
        F.col("Topic").alias("RefTopic"),
        F.col("Question").alias("RefQuestion"),
        F.col("DataValueTypeIDs").alias("RefTypes"),
        F.lit(True).alias("_known"),
    )
    j = combos.join(ref, "QuestionID", "left")
    known = F.col("_known").isNotNull()
    issues = F.array(
        F.when(~known, F.lit("unknown_question")),
        F.when(
            known & (F.col("Topic").isNull() | (F.col("Topic") != F.col("RefTopic"))),
            F.lit("topic_mismatch"),
        ),
        F.when(
            known & (F.col("Question").isNull() | (F.col("Question") != F.col("RefQuestion"))),
            F.lit("question_mismatch"),
        ),
        F.when(
            known
            & (
                F.col("DataValueTypeID").isNull()
                | ~F.coalesce(F.array_contains("RefTypes", F.col("DataValueTypeID")), F.lit(False))
            ),
            F.lit("value_type_unlisted"),
        ),
    )
    return (
        j.select("QuestionID", "n", F.explode(F.array_compact(issues)).alias("Issue"))
        .groupBy("QuestionID", "Issue")
        .agg(F.sum("n").cast("long").alias("Rows"))
    )
