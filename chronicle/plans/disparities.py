"""Demographic disparity tables.

Demographic rows are those of three categories, matched exactly and
case-sensitively before any normalisation, so a category spelled ``gender``
is not one of them.  Normalising a label trims spaces and title-cases each
space-separated word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions import normalize_label, safe_ratio
from chronicle.operators.aggregates import pivot_mean
from chronicle.operators.quality import (
    flagged,
    label_variants,
    subgroup_reconciliation,
)

# Stratification categories treated as demographic groups (exact text).
DEMOGRAPHIC_CATEGORIES = ["Race/Ethnicity", "Age", "Gender"]
OVERALL_CATEGORY = "Overall"
PLACE_YEAR = ["Topic", "LocationAbbr", "YearStart"]
TOLERANCE = 15.0


def demographic_rows(obs: DataFrame) -> DataFrame:
    """Rows of the demographic categories with a value; stratification columns renamed."""
    return (
        obs.where(
            F.col("StratificationCategory1").isin(DEMOGRAPHIC_CATEGORIES)
            & F.col("DataValue").isNotNull()
        )
        .withColumnsRenamed(
            {"StratificationCategory1": "StratificationCategory", "Stratification1": "Stratification"}
        )
        .select(
            "YearStart",
            "LocationID",
            "LocationAbbr",
            "LocationDesc",
            "Topic",
            "Question",
            "DataValue",
            "StratificationCategory",
            "Stratification",
        )
    )


def dim_demographic(obs: DataFrame) -> DataFrame:
    """Distinct raw (category, group) pairs, normalised afterwards (variants may repeat)."""
    return (
        demographic_rows(obs)
        .select("StratificationCategory", "Stratification")
        .distinct()
        .select(
            normalize_label("StratificationCategory").alias("StratificationCategory"),
            normalize_label("Stratification").alias("Stratification"),
        )
    )


def pivot_label() -> F.Column:
    """``<Category>_<Group>`` of the normalised labels; a NULL group leaves the category."""
    return F.concat_ws("_", normalize_label("StratificationCategory"), normalize_label("Stratification"))


def fact_disparities_pivot(obs: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One column of rounded means per demographic label, per (topic, state, year).

    ``labels`` fixes the columns; without it they are discovered from the data.
    """
    rows = demographic_rows(obs).withColumn("PivotCol", pivot_label())
    return pivot_mean(rows, PLACE_YEAR, "PivotCol", values=labels)


def overall_rows(obs: DataFrame) -> DataFrame:
    return obs.where(
        (F.col("StratificationCategory1") == OVERALL_CATEGORY) & F.col("DataValue").isNotNull()
    ).select(*PLACE_YEAR, F.col("DataValue").alias("OverallValue"))


def quality_disparities_report(obs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Subgroup sums per (topic, state, year, category) against every overall value."""
    return subgroup_reconciliation(
        demographic_rows(obs),
        overall_rows(obs),
        PLACE_YEAR,
        "StratificationCategory",
        tolerance=tolerance,
    )


def disparity_mismatches(obs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    return flagged(quality_disparities_report(obs, tolerance), "FlagLargeMismatch")


def disparity_gap(obs: DataFrame) -> DataFrame:
    """Highest and lowest group mean per (topic, state, year, category), with gap and ratio.

    Ties go to the group first in code-point order.  Picking the extremes
    with ``min`` over (mean, group) structs is a map-side-combined aggregate.
    """
    rows = demographic_rows(obs).select(
        *PLACE_YEAR,
        normalize_label("StratificationCategory").alias("StratificationCategory"),
        normalize_label("Stratification").alias("Group"),
        "DataValue",
    )
    means = (
        rows.where(F.col("Group").isNotNull())
        .groupBy(*PLACE_YEAR, "StratificationCategory", "Group")
        .agg(F.avg("DataValue").alias("Mean"))
    )
    ext = (
        means.groupBy(*PLACE_YEAR, "StratificationCategory")
        .agg(
            F.count(F.lit(1)).alias("GroupCount"),
            F.min(F.struct((-F.col("Mean")).alias("k"), F.col("Group").alias("g"), F.col("Mean").alias("m"))).alias("hi"),
            F.min(F.struct(F.col("Mean").alias("k"), F.col("Group").alias("g"))).alias("lo"),
        )
        .where(F.col("GroupCount") >= 2)
    )
    return ext.select(
        *PLACE_YEAR,
        "StratificationCategory",
        "GroupCount",
        F.col("hi.g").alias("HighGroup"),
        F.col("hi.m").alias("HighMean"),
        F.col("lo.g").alias("LowGroup"),
        F.col("lo.k").alias("LowMean"),
        (F.col("hi.m") - F.col("lo.k")).alias("Gap"),
        safe_ratio(F.col("hi.m"), F.col("lo.k")).alias("Ratio"),
    )


def gender_gap_trend(obs: DataFrame) -> DataFrame:
    """Male minus female mean per (topic, state, year) and its change since the previous such year."""
    group = normalize_label("Stratification1")
    rows = obs.where(
        (F.col("StratificationCategory1") == "Gender")
        & F.col("DataValue").isNotNull()
        & group.isin("Male", "Female")
    )
    means = (
        rows.groupBy(*PLACE_YEAR)
        .agg(
            F.avg(F.when(group == "Male", F.col("DataValue"))).alias("MaleMean"),
            F.avg(F.when(group == "Female", F.col("DataValue"))).alias("FemaleMean"),
        )
        .where(F.col("MaleMean").isNotNull() & F.col("FemaleMean").isNotNull())
        .withColumn("Gap", F.col("MaleMean") - F.col("FemaleMean"))
    )
    w = Window.partitionBy("Topic", "LocationAbbr").orderBy(F.col("YearStart").asc_nulls_first())
    return means.withColumn("PrevGap", F.lag("Gap", 1).over(w)).withColumn(
        "GapChange", F.col("Gap") - F.col("PrevGap")
    ).select(*PLACE_YEAR, "MaleMean", "FemaleMean", "Gap", "PrevGap", "GapChange")


def label_variant_report(obs: DataFrame) -> DataFrame:
    return label_variants(obs, "StratificationCategory1", "Stratification1")


def tables(obs: DataFrame, share: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The disparities job's published tables by name.

    ``share`` is part of the common job interface; these tables reuse no
    intermediate worth keeping, so it is not used.
    """
    return {
        "dim_demographic": dim_demographic(obs),
        "fact_disparities_pivot": fact_disparities_pivot(obs),
        "quality_disparities_report": quality_disparities_report(obs),
    }
