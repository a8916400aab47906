"""Dimension building: distinct projections, best record per key, year table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_projection(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct rows of ``{source: output}`` columns; NULL is a value, text is exact."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()]).distinct()


def best_location_record(
    df: DataFrame,
    id_col: str = "LocationID",
    desc_col: str = "LocationDesc",
    state_col: str = "LocationAbbr",
    state_name: str = "StateAbbr",
) -> DataFrame:
    """One whole winning row per non-NULL id, as text.

    Ranking: a row with a description first, then one with a state, then the
    longest description, then description and state ascending (code points).
    The winner's state is kept even when NULL.  A missing description is
    filled with the id text.

    The winner is found with ``min`` over a struct of rank fields, which Spark
    aggregates map-side; unlike a ``row_number`` window it never holds one
    id's raw rows in a single task, so a hot id cannot stall the stage.  Text
    in the struct makes that a sorting aggregate, so it gets distinct rows only.
    """
    desc = F.col(desc_col)
    state = F.col(state_col)
    rank = F.struct(
        F.when(desc.isNotNull(), 0).otherwise(1).alias("no_desc"),
        F.when(state.isNotNull(), 0).otherwise(1).alias("no_state"),
        (-F.coalesce(F.length(desc), F.lit(0))).alias("neg_len"),
        desc.alias("desc"),
        state.alias("state"),
    )
    best = (
        df.where(F.col(id_col).isNotNull())
        .select(id_col, desc_col, state_col)
        .distinct()
        .groupBy(id_col)
        .agg(F.min(rank).alias("_best"))
    )
    id_text = F.col(id_col).cast("string")
    return best.select(
        id_text.alias(id_col),
        F.coalesce(F.col("_best.desc"), id_text).alias(desc_col),
        F.col("_best.state").alias(state_name),
    )


def year_dimension(df: DataFrame, year_col: str = "YearStart") -> DataFrame:
    """Observed years with their 1 January date; NULL year gives NULL date, no error."""
    y = F.col(year_col)
    date = F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))
    return (
        df.select(y.alias(year_col))
        .distinct()
        .withColumn("Date", date)
        .withColumn("Year", F.year("Date"))
    )


def observation_fact(
    df: DataFrame,
    columns: Sequence[tuple[str, str]] = (
        ("YearStart", "Year"),
        ("LocationID", "LocationID"),
        ("Topic", "Topic"),
        ("Question", "Question"),
        ("DataValue", "Prevalence"),
        ("StratificationCategory1", "StratificationCategory"),
        ("Stratification1", "Stratification"),
    ),
    value: str = "DataValue",
) -> DataFrame:
    """Row-level fact: rows with a usable value, renamed; duplicates kept."""
    return df.where(F.col(value).isNotNull()).select(
        *[F.col(src).alias(dst) for src, dst in columns]
    )
