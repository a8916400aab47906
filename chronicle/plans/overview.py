"""Overview tables: star schema and location completeness.

Every function takes the nine-column analysis frame (see
:func:`chronicle.sources.ingest`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.functions import mean_half_up, round_half_up
from chronicle.operators.aggregates import grouped_mean
from chronicle.operators.dimensions import (
    best_location_record,
    distinct_projection,
    observation_fact,
    year_dimension,
)
from chronicle.operators.quality import flagged, missing_rate as _missing_rate

LOCATION_TOPIC = ["LocationDesc", "LocationID", "Topic"]
LOCATION_STATE_TOPIC = ["LocationDesc", "LocationID", "LocationAbbr", "Topic"]
COMPLETENESS_KEY = ["LocationID", "Topic"]
MISSING_THRESHOLD_PCT = 20.0


def location_topic_avg(obs: DataFrame) -> DataFrame:
    """Mean value per (description, id, topic), all questions and groups pooled."""
    return grouped_mean(obs, LOCATION_TOPIC, mean_name="AvgPrevalance")


def location_prevalence(obs: DataFrame) -> DataFrame:
    """Mean value per (description, id, state, topic)."""
    return grouped_mean(obs, LOCATION_STATE_TOPIC, mean_name="AvgPrevalance")


def missing_rate(obs: DataFrame) -> DataFrame:
    """Share of rows without a value per (id, topic), flagged above 20 percent."""
    return _missing_rate(obs, COMPLETENESS_KEY, threshold_pct=MISSING_THRESHOLD_PCT)


def missing_flagged(obs: DataFrame) -> DataFrame:
    return flagged(missing_rate(obs), "FlagMissingGt20Pct")


def fact_county_prevalance(obs: DataFrame) -> DataFrame:
    """Location prevalence with the completeness figures of its (id, topic).

    One scan: the per-(description, id, state, topic) aggregate carries its
    row and missing counts, and the (id, topic) completeness figures are a
    second aggregate over that small table.  Joining them back never fans
    out (one completeness row per key; NULL keys get NULL figures).
    """
    fine = obs.groupBy(*LOCATION_STATE_TOPIC).agg(
        mean_half_up("DataValue", 2).alias("AvgPrevalance"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("DataValue").isNull()).alias("_missing"),
    )
    qc = (
        fine.groupBy(*COMPLETENESS_KEY)
        .agg(F.sum("_rows").alias("TotalRows"), F.sum("_missing").alias("MissingRows"))
        .select(
            *COMPLETENESS_KEY,
            round_half_up(F.col("MissingRows") / F.col("TotalRows") * 100, 2).alias("MissingPct"),
        )
        .withColumn("FlagMissingGt20Pct", F.col("MissingPct") > F.lit(MISSING_THRESHOLD_PCT))
    )
    return fine.join(qc, COMPLETENESS_KEY, "left").select(
        "LocationID",
        "Topic",
        "LocationDesc",
        "LocationAbbr",
        "AvgPrevalance",
        "MissingPct",
        "FlagMissingGt20Pct",
    )


def dim_location(obs: DataFrame) -> DataFrame:
    return best_location_record(obs)


def dim_topic(obs: DataFrame) -> DataFrame:
    return distinct_projection(obs, {"Topic": "Topic", "Question": "Question"})


def dim_stratification(obs: DataFrame) -> DataFrame:
    return distinct_projection(
        obs,
        {"StratificationCategory1": "StratificationCategory", "Stratification1": "Stratification"},
    )


def dim_year(obs: DataFrame) -> DataFrame:
    return year_dimension(obs, "YearStart")


def fact_chronic_disease(obs: DataFrame) -> DataFrame:
    return observation_fact(obs)


def tables(obs: DataFrame, share: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The overview job's published tables by name.

    ``share`` is part of the common job interface; these tables reuse no
    intermediate worth keeping, so it is not used.
    """
    return {
        "fact_chronic_disease": fact_chronic_disease(obs),
        "dim_location": dim_location(obs),
        "dim_topic": dim_topic(obs),
        "dim_stratification": dim_stratification(obs),
        "fact_county_prevalance": fact_county_prevalance(obs),
        "dim_year": dim_year(obs),
    }

