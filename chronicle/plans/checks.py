"""Raw-input checks: validation, quarantine, key integrity and reference data.

These work on the raw observation table (all 28 columns, declared schema)
rather than the nine-column analysis frame, because they inspect columns
the analysis jobs do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.functions import parse_measure, strip_space
from chronicle.operators.quality import (
    deduplicate_keys,
    duplicate_keys,
    interval_check,
    name_conflicts,
    share_of_rows,
    validation_summary,
    with_reasons,
)
from chronicle.operators.reference import catalog_issues, location_issues
from chronicle.plans import overview, risk, trends
from chronicle.schema import NATURAL_KEY
from chronicle.sources import ingest

QUARANTINE_COLUMNS = [
    "YearStart",
    "LocationID",
    "LocationAbbr",
    "Topic",
    "QuestionID",
    "DataValueTypeID",
    "StratificationID1",
    "DataValue",
]

SUPPRESSION_SYMBOL = "~"


def _value() -> F.Column:
    return parse_measure("DataValue")


def raw_ingest(raw: DataFrame) -> DataFrame:
    return ingest(raw)


def raw_validation_summary(raw: DataFrame) -> DataFrame:
    return validation_summary(raw)


def validated_observations(raw: DataFrame) -> DataFrame:
    """Every raw row with its ``reasons`` list and a ``quarantined`` flag.

    Publishing this one frame partitioned by ``quarantined`` writes clean and
    quarantined rows to separate folders.
    """
    return with_reasons(raw).withColumn("quarantined", F.coalesce(F.size("reasons") > 0, F.lit(False)))


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("quarantined")).select(*QUARANTINE_COLUMNS, "reasons")


def clean_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("quarantined")).drop("reasons", "quarantined")


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    return duplicate_keys(raw, NATURAL_KEY, _value()).select(
        *NATURAL_KEY, "Rows", "DistinctRows", "DistinctValues"
    )


def observation_dedup(raw: DataFrame) -> DataFrame:
    return deduplicate_keys(raw, NATURAL_KEY, _value())


def location_name_conflicts(raw: DataFrame) -> DataFrame:
    return name_conflicts(raw, "LocationID", "LocationDesc")


def suppression_rate(raw: DataFrame) -> DataFrame:
    suppressed = F.coalesce(strip_space("DataValueFootnoteSymbol") == SUPPRESSION_SYMBOL, F.lit(False))
    return share_of_rows(raw, ["LocationAbbr", "Topic"], suppressed, "Rows", "SuppressedRows", "SuppressedPct")


def confidence_interval_check(raw: DataFrame) -> DataFrame:
    return interval_check(raw, ["Topic", "DataValueTypeID"], _value())


def location_reference_check(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    return location_issues(raw, lookup)


def catalog_reference_check(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    return catalog_issues(raw, catalog)


def topic_question_profile(raw: DataFrame) -> DataFrame:
    """Per (Topic, QuestionID): volume, usable values, question spellings, value types, years, places."""
    # Several distinct counts copy every row they read, so they read the distinct combinations only.
    combinations = raw.groupBy("Topic", "QuestionID", "Question", "DataValueTypeID", "LocationID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count(_value()).alias("ValueRows"),
        F.min("YearStart").alias("MinYear"),
        F.max("YearStart").alias("MaxYear"),
    )
    return combinations.groupBy("Topic", "QuestionID").agg(
        F.sum("Rows").alias("Rows"),
        F.sum("ValueRows").alias("ValueRows"),
        F.count_distinct("Question").alias("QuestionTexts"),
        F.sort_array(F.collect_set("DataValueTypeID")).alias("ValueTypes"),
        F.min("MinYear").alias("MinYear"),
        F.max("MaxYear").alias("MaxYear"),
        F.count_distinct("LocationID").alias("Locations"),
    )


def supported_pair_count(risk_side: DataFrame, condition_side: DataFrame) -> DataFrame:
    """Pairs per (state, risk topic, condition topic) with enough support, counted row by row without pairing."""
    per_key = risk_side.groupBy(*risk.PAIR_KEY, "RiskTopic").agg(F.count(F.lit(1)).alias("n"))
    met = condition_side.join(per_key, risk.PAIR_KEY, "inner")
    groups = met.groupBy(*risk.SUPPORT_GROUP).agg(F.sum("n").alias("pairs"))
    return groups.where(F.col("pairs") >= risk.MIN_PAIRS_PER_STATE)


def gold_count_reconciliation(raw: DataFrame) -> DataFrame:
    """Five count invariants between the raw input and the published tables."""
    obs = ingest(raw)
    spark = raw.sparkSession

    def scalar(df: DataFrame, expr: F.Column) -> F.Column:
        return df.agg(expr.cast("long").alias("v")).select(F.coalesce("v", F.lit(0).cast("long"))).scalar()

    input_rows = scalar(obs, F.count(F.lit(1)))
    value_rows = scalar(obs, F.count("DataValue"))
    pair_rows = supported_pair_count(risk.risk_rows(obs), risk.condition_rows(obs))
    joined_rows = (
        risk.quality_risk_join_report(obs).where(F.col("Metric") == "joined_rows").select("Value").scalar()
    )
    checks = [
        ("missing_rate_rows", input_rows, scalar(overview.missing_rate(obs), F.sum("TotalRows"))),
        ("fact_rows", value_rows, scalar(overview.fact_chronic_disease(obs), F.count(F.lit(1)))),
        ("state_records", value_rows, scalar(trends.state_yearly_avg(obs), F.sum("RecordCount"))),
        ("national_records", value_rows, scalar(trends.fact_national_trends(obs), F.sum("TotalRecords"))),
        ("pair_rows", scalar(pair_rows, F.sum("pairs")), joined_rows),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("Check"),
            exp.cast("long").alias("Expected"),
            act.cast("long").alias("Actual"),
            (exp.cast("long") == act.cast("long")).alias("Holds"),
        )
        for name, exp, act in checks
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))
