"""Trend tables: state and national yearly means, year-over-year change, coverage.

Everything starts from a per-(year, topic, state) aggregate, so windows and
second-level aggregates run over a table whose size is bounded by the
number of series and years, not by the raw row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chronicle.operators.aggregates import (
    distinct_with_null_count,
    grouped_mean,
    previous_period_change,
    previous_row_change,
)
from chronicle.operators.quality import coverage_status, incomplete_groups

YEAR_TOPIC_STATE = ["YearStart", "Topic", "LocationAbbr"]
YEAR_TOPIC = ["YearStart", "Topic"]
SERIES = ["Topic", "LocationAbbr"]
RECORD_THRESHOLD = 1000


def state_yearly_avg(obs: DataFrame) -> DataFrame:
    """Yearly mean (2 dp) and non-NULL record count per (year, topic, state)."""
    return grouped_mean(
        obs, YEAR_TOPIC_STATE, mean_name="YearlyAvgPrevalence", count_name="RecordCount"
    )


def yoy_change(obs: DataFrame, yearly: DataFrame | None = None) -> DataFrame:
    """State yearly means with change against the previous observed year of the series."""
    yearly = yearly if yearly is not None else state_yearly_avg(obs)
    return previous_row_change(yearly, SERIES, "YearStart", "YearlyAvgPrevalence")


def consecutive_yoy_change(obs: DataFrame) -> DataFrame:
    """State yearly means with change against the preceding calendar year only."""
    return previous_period_change(state_yearly_avg(obs), SERIES, "YearStart", "YearlyAvgPrevalence")


def expected_state_count(obs: DataFrame) -> DataFrame:
    """One row: distinct state codes in the input, NULL counted as one."""
    return distinct_with_null_count(obs, "LocationAbbr", "ExpectedStateCount")


def incomplete_years(obs: DataFrame) -> DataFrame:
    return incomplete_groups(state_yearly_avg(obs), expected_state_count(obs), YEAR_TOPIC).select(
        "YearStart", "Topic", "StateCount", "ExpectedStateCount", "DataStatus"
    )


def data_quality_report(
    obs: DataFrame,
    record_threshold: int = RECORD_THRESHOLD,
    yearly: DataFrame | None = None,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Per (year, topic): records, states present and a status; sorted.

    ``yearly`` and ``expected`` may be passed in when already computed.
    """
    return coverage_status(
        yearly if yearly is not None else state_yearly_avg(obs),
        expected if expected is not None else expected_state_count(obs),
        YEAR_TOPIC,
        record_threshold=record_threshold,
    ).orderBy("YearStart", "Topic")


def fact_state_trends(
    obs: DataFrame, yearly: DataFrame | None = None, expected: DataFrame | None = None
) -> DataFrame:
    """Year-over-year state trends with their (year, topic) quality status; sorted."""
    status = data_quality_report(obs, yearly=yearly, expected=expected).select("YearStart", "Topic", "QualityStatus")
    return (
        yoy_change(obs, yearly)
        .join(status, YEAR_TOPIC, "left")
        .select(
            "YearStart",
            "Topic",
            "LocationAbbr",
            "YearlyAvgPrevalence",
            "RecordCount",
            "PrevYearPrevalence",
            "YoY_Change",
            "YoY_ChangePercent",
            "QualityStatus",
        )
        .orderBy("LocationAbbr", "Topic", "YearStart")
    )


def fact_national_trends(obs: DataFrame) -> DataFrame:
    """Yearly topic mean over all raw rows (not a mean of state means), with change."""
    national = grouped_mean(
        obs, YEAR_TOPIC, mean_name="NationalAvgPrevalence", count_name="TotalRecords"
    )
    return previous_row_change(national, ["Topic"], "YearStart", "NationalAvgPrevalence").orderBy(
        "Topic", "YearStart"
    )


def tables(obs: DataFrame, share: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The trends job's published tables by name.

    ``share`` (e.g. a persist) is applied to the state-year aggregate and the
    expected state count, which both published state tables reuse.
    """
    share = share or (lambda df: df)
    yearly = share(state_yearly_avg(obs))
    expected = share(expected_state_count(obs))
    return {
        "fact_state_trends": fact_state_trends(obs, yearly, expected),
        "fact_national_trends": fact_national_trends(obs),
        "data_quality_report": data_quality_report(obs, yearly=yearly, expected=expected),
    }

