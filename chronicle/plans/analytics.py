"""Further analyses of the state-topic series and value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.functions import round_half_up
from chronicle.operators.aggregates import grouped_mean, level_means
from chronicle.operators.clustering import kmeans_clusters, standardized_profiles
from chronicle.operators.quantiles import exact_quantiles
from chronicle.operators.series import (
    increase_runs,
    linear_trend,
    missing_periods,
    previous_period_value,
    rank_within,
    trailing_window_mean,
    turning_points,
)
from chronicle.plans.disparities import demographic_rows, pivot_label
from chronicle.plans.trends import state_yearly_avg

SERIES = ["Topic", "LocationAbbr"]
TOP_N = 5
QUARTILES = [0.25, 0.5, 0.75]
# Relative standard deviation asked of the distinct-count sketch.
APPROX_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
APPROX_ACCURACY = 10000


def state_means(obs: DataFrame) -> DataFrame:
    """State yearly means (2 dp) with non-NULL keys and mean."""
    return (
        state_yearly_avg(obs)
        .where(
            F.col("YearStart").isNotNull()
            & F.col("Topic").isNotNull()
            & F.col("LocationAbbr").isNotNull()
            & F.col("YearlyAvgPrevalence").isNotNull()
        )
        .select("Topic", "YearStart", "LocationAbbr", F.col("YearlyAvgPrevalence").alias("StateMean"))
    )


def top_states_by_topic_year(obs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` states by yearly mean per (topic, year); ties share a rank and are all kept."""
    ranked = rank_within(state_means(obs), ["Topic", "YearStart"], "StateMean")
    return ranked.where(F.col("Rank") <= n).select(
        "Topic", "YearStart", "LocationAbbr", F.col("StateMean").alias("YearlyAvgPrevalence"), "Rank"
    )


def state_rank_change(obs: DataFrame) -> DataFrame:
    """Each state's rank within (topic, year) and its change since the previous calendar year."""
    ranked = rank_within(state_means(obs), ["Topic", "YearStart"], "StateMean")
    prev = previous_period_value(ranked, SERIES, "YearStart", "Rank", "PrevRank")
    return prev.select(
        "Topic",
        "YearStart",
        "LocationAbbr",
        F.col("Rank").cast("int"),
        F.col("PrevRank").cast("int"),
        (F.col("PrevRank") - F.col("Rank")).cast("int").alias("RankChange"),
    )


def national_vs_state_gap(obs: DataFrame) -> DataFrame:
    """State yearly mean against the national mean of the same topic and year."""
    national = grouped_mean(obs, ["YearStart", "Topic"], mean_name="NationalMean").where(
        F.col("NationalMean").isNotNull()
    )
    gap = round_half_up(F.col("StateMean") - F.col("NationalMean"), 2)
    return (
        state_means(obs)
        .join(national, ["YearStart", "Topic"], "inner")
        .select(
            "Topic",
            "YearStart",
            "LocationAbbr",
            "StateMean",
            "NationalMean",
            gap.alias("Gap"),
            (gap > 0).alias("AboveNational"),
        )
    )


def increase_streaks(obs: DataFrame, min_increases: int = 3) -> DataFrame:
    return increase_runs(state_means(obs), SERIES, "YearStart", "StateMean", min_increases)


def prevalence_trend_forecast(obs: DataFrame, min_years: int = 3) -> DataFrame:
    fit = linear_trend(state_means(obs), SERIES, "YearStart", "StateMean", min_years)
    return fit.select(
        *SERIES, F.col("Years").cast("long"), "Slope", "Intercept", "ForecastYear", "Forecast"
    )


def trend_turning_points(obs: DataFrame, min_years: int = 7) -> DataFrame:
    """The year in which each state's trend for a topic turned, and the yearly change before and after it."""
    usable = obs.where("Topic IS NOT NULL AND LocationAbbr IS NOT NULL AND YearStart IS NOT NULL AND DataValue IS NOT NULL")
    means = usable.groupBy(*SERIES, "YearStart").agg(F.avg("DataValue").alias("Mean"))
    return turning_points(means, SERIES, "YearStart", "Mean", min_years)


def rolling_three_year_avg(obs: DataFrame) -> DataFrame:
    return trailing_window_mean(
        obs, SERIES, "YearStart", "DataValue", 3, "Avg3y", "RecordCount3y"
    ).select("YearStart", "Topic", "LocationAbbr", "Avg3y", "RecordCount3y")


def series_year_gaps(obs: DataFrame) -> DataFrame:
    return missing_periods(obs, SERIES, "YearStart", "MissingYear")


def prevalence_rollup(obs: DataFrame) -> DataFrame:
    """Mean and record count per (topic, state, year), (topic, year), topic and overall."""
    levels = {
        "topic_state_year": ["Topic", "LocationAbbr", "YearStart"],
        "topic_year": ["Topic", "YearStart"],
        "topic": ["Topic"],
        "all": [],
    }
    out = level_means(obs, levels, ["Topic", "LocationAbbr", "YearStart"])
    return out.select("Level", "Topic", "LocationAbbr", "YearStart", "Records", "MeanValue")


def approx_state_count(obs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct states per (year, topic); mergeable, one pass."""
    return obs.groupBy("YearStart", "Topic").agg(
        F.approx_count_distinct("LocationAbbr", rsd).alias("ApproxStateCount")
    )


def approx_distinct_locations(obs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return obs.groupBy("Topic").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.approx_count_distinct("LocationID", rsd).alias("ApproxLocations"),
    )


def approx_median_prevalence(obs: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch-based quartiles per (topic, year): each is a value of the group."""
    q = F.percentile_approx("DataValue", QUARTILES, accuracy)
    return (
        obs.groupBy("Topic", "YearStart")
        .agg(F.count("DataValue").alias("Values"), q.alias("_q"))
        .where(F.col("Values") > 0)
        .select(
            "Topic",
            "YearStart",
            "Values",
            F.col("_q")[0].alias("ApproxP25"),
            F.col("_q")[1].alias("ApproxMedian"),
            F.col("_q")[2].alias("ApproxP75"),
        )
    )


def exact_median_prevalence(obs: DataFrame) -> DataFrame:
    """Exact quartiles per (topic, year) by linear interpolation at p x (n - 1).

    Distributed selection (see :mod:`chronicle.operators.quantiles`): no task
    holds a whole group's values, however large the group.
    """
    return exact_quantiles(obs, ["Topic", "YearStart"], "DataValue", QUARTILES, ["P25", "Median", "P75"])


# Number of state groups sought by the profile clustering.
PROFILE_CLUSTERS = 4


def state_profiles(obs: DataFrame) -> DataFrame:
    """Long (LocationAbbr, Feature, Value): a state's mean per topic and per demographic group."""
    states = obs.where(F.col("LocationAbbr").isNotNull() & F.col("DataValue").isNotNull())
    by_topic = (
        states.where(F.col("Topic").isNotNull())
        .groupBy("LocationAbbr", F.concat(F.lit("topic:"), F.col("Topic")).alias("Feature"))
        .agg(F.avg("DataValue").alias("Value"))
    )
    by_group = (
        demographic_rows(obs)
        .where(F.col("LocationAbbr").isNotNull())
        .groupBy("LocationAbbr", F.concat(F.lit("group:"), pivot_label()).alias("Feature"))
        .agg(F.avg("DataValue").alias("Value"))
    )
    return by_topic.unionByName(by_group)


def state_profile_clusters(obs: DataFrame, k: int = PROFILE_CLUSTERS, seed: int = 7) -> DataFrame:
    """K-means clusters of states by their standardised topic and demographic profile."""
    wide, features = standardized_profiles(state_profiles(obs), "LocationAbbr", "Feature", "Value")
    return kmeans_clusters(wide, "LocationAbbr", features, k, seed=seed)
