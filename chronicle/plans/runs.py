"""Runnable queries: each takes a session and the folder holding the tables.

These are the library's entry points for scheduling tools and notebooks.
Each reads the tables it needs with their declared schemas and returns a
lazy DataFrame (or, for publishing jobs, the table of what was published).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.operators.joins import rows_with_keys
from chronicle.plans import analytics, checks, disparities, gold, hotspots, intervals, overview, releases, revisions, risk, star, summaries, trends, upkeep
from chronicle.schema import CATALOG_SCHEMA, NATURAL_KEY
from chronicle.session import shared_dir
from chronicle.sinks import publish_partitioned, publish_table, read_partitioned, read_published
from chronicle.sources import (
    analysis_frame,
    read_catalog,
    read_locations,
    read_observations,
    read_updates,
)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_frame(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


def output_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Publishing folder for ``data_dir`` under the cluster's shared directory.

    The folder is fixed per input folder, so a rerun on the same input
    replaces the earlier run's tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/chronicle/{purpose}/{tag}"


# ------------------------------------------------------------------ overview
def location_topic_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.location_topic_avg(_obs(spark, data_dir))


def location_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.location_prevalence(_obs(spark, data_dir))


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.missing_rate(_obs(spark, data_dir))


def missing_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.missing_flagged(_obs(spark, data_dir))


def fact_county_prevalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.fact_county_prevalance(_obs(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dim_location(_obs(spark, data_dir))


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dim_topic(_obs(spark, data_dir))


def dim_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dim_stratification(_obs(spark, data_dir))


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dim_year(_obs(spark, data_dir))


def fact_chronic_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.fact_chronic_disease(_obs(spark, data_dir))


# -------------------------------------------------------------------- trends
def state_yearly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.state_yearly_avg(_obs(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_change(_obs(spark, data_dir))


def consecutive_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.consecutive_yoy_change(_obs(spark, data_dir))


def expected_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.expected_state_count(_obs(spark, data_dir))


def incomplete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.incomplete_years(_obs(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.data_quality_report(_obs(spark, data_dir))


def fact_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fact_state_trends(_obs(spark, data_dir))


def fact_national_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fact_national_trends(_obs(spark, data_dir))


# --------------------------------------------------------------- disparities
def demographic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.demographic_rows(_obs(spark, data_dir))


def dim_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.dim_demographic(_obs(spark, data_dir))


def fact_disparities_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.fact_disparities_pivot(_obs(spark, data_dir))


def quality_disparities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.quality_disparities_report(_obs(spark, data_dir))


def disparity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.disparity_mismatches(_obs(spark, data_dir))


def disparity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.disparity_gap(_obs(spark, data_dir))


def gender_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.gender_gap_trend(_obs(spark, data_dir))


def label_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparities.label_variant_report(_obs(spark, data_dir))


# ---------------------------------------------------------------------- risk
def risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_rows(_obs(spark, data_dir))


def condition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.condition_rows(_obs(spark, data_dir))


def risk_condition_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_condition_join(_obs(spark, data_dir))


def fact_risk_condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.fact_risk_condition_pairs(_obs(spark, data_dir))


def risk_condition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_condition_correlation(_obs(spark, data_dir))


def state_risk_condition_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.state_risk_condition_corr(_obs(spark, data_dir))


def risk_condition_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_condition_regression(_obs(spark, data_dir))


def quality_risk_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.quality_risk_join_report(_obs(spark, data_dir))


def risk_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_key_coverage(_obs(spark, data_dir))


# -------------------------------------------------------------- raw checks
def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.raw_ingest(_raw(spark, data_dir))


def raw_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.raw_validation_summary(_raw(spark, data_dir))


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean and quarantined rows to separate folders; returns the quarantined rows read back."""
    folder = output_folder(spark, "quarantine", data_dir)
    validated = checks.validated_observations(_raw(spark, data_dir))
    publish_table(validated, folder, "validated_observations", partition_by=["quarantined"])
    back = read_published(spark, folder, "validated_observations", validated.schema)
    return checks.quarantined_rows(back)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_key_report(_raw(spark, data_dir))


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated observation table and returns it read back."""
    folder = output_folder(spark, "dedup", data_dir)
    publish_table(checks.observation_dedup(_raw(spark, data_dir)), folder, "observation_dedup")
    return read_published(spark, folder, "observation_dedup")


def location_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.location_name_conflicts(_raw(spark, data_dir))


def suppression_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.suppression_rate(_raw(spark, data_dir))


def confidence_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.confidence_interval_check(_raw(spark, data_dir))


def location_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.location_reference_check(_raw(spark, data_dir), read_locations(spark, data_dir))


def catalog_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.catalog_reference_check(_raw(spark, data_dir), read_catalog(spark, data_dir))


def topic_question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.topic_question_profile(_raw(spark, data_dir))


def gold_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.gold_count_reconciliation(_raw(spark, data_dir))


# ----------------------------------------------------------------- analytics
def top_states_by_topic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_states_by_topic_year(_obs(spark, data_dir))


def state_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_rank_change(_obs(spark, data_dir))


def national_vs_state_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.national_vs_state_gap(_obs(spark, data_dir))


def increase_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.increase_streaks(_obs(spark, data_dir))


def prevalence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.prevalence_rollup(_obs(spark, data_dir))


def approx_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_state_count(_obs(spark, data_dir))


def approx_median_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_median_prevalence(_obs(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_locations(_obs(spark, data_dir))


def exact_median_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exact_median_prevalence(_obs(spark, data_dir))


def prevalence_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.prevalence_trend_forecast(_obs(spark, data_dir))


def state_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_profile_clusters(_obs(spark, data_dir))


def rolling_three_year_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_three_year_avg(_obs(spark, data_dir))


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trend_turning_points(_obs(spark, data_dir))


def county_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.county_hot_spots(_raw(spark, data_dir), read_locations(spark, data_dir))


def places_clearly_apart(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.places_clearly_apart(_raw(spark, data_dir), read_locations(spark, data_dir))


def year_range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.year_range_summaries(_obs(spark, data_dir), output_folder(spark, "year-ranges", data_dir))


def series_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.series_year_gaps(_obs(spark, data_dir))


# ----------------------------------------------------------------- revisions
def updates_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the merged observation table and returns it read back (a rerun replaces it whole)."""
    folder = output_folder(spark, "merged", data_dir)
    merged = revisions.updates_upsert_merge(_raw(spark, data_dir), read_updates(spark, data_dir))
    publish_table(merged, folder, "merged_observations")
    return read_published(spark, folder, "merged_observations", merged.schema)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_history(_raw(spark, data_dir), read_updates(spark, data_dir))


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.observation_versions(read_updates(spark, data_dir))


def values_known_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.values_known_at_month_end(read_updates(spark, data_dir))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released observations against those with all revisions applied.

    Both hold the same rows for a key without revisions, so only the others are compared.
    """
    updates = read_updates(spark, data_dir)
    base = rows_with_keys(_raw(spark, data_dir), updates, NATURAL_KEY)
    return releases.release_comparison(base, revisions.refreshed_observations(base, updates))


def observation_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all observations, applies the revisions month by month and reports what each month did."""
    return upkeep.observation_store_upkeep(_raw(spark, data_dir), read_updates(spark, data_dir), output_folder(spark, "observation-store", data_dir))


def trends_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes both trend tables, corrects them by the revisions and returns their rows."""
    return upkeep.trends_incremental_refresh(_raw(spark, data_dir), read_updates(spark, data_dir), output_folder(spark, "trend-upkeep", data_dir))


def updates_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.updates_late_arrivals(read_updates(spark, data_dir))


def updates_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.updates_ingest_monitor(read_updates(spark, data_dir))


# ---------------------------------------------------------------- publishing
def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the indicator catalog as one named output and reads it back."""
    folder = output_folder(spark, "published", data_dir)
    publish_table(read_catalog(spark, data_dir), folder, "indicator_catalog")
    return read_published(spark, folder, "indicator_catalog", CATALOG_SCHEMA)


def fact_partitioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the observation fact by (Year, Topic) folders; returns rows per folder read back."""
    folder = output_folder(spark, "partitioned", data_dir)
    fact = overview.fact_chronic_disease(_obs(spark, data_dir))
    publish_partitioned(fact, folder, "fact_chronic_disease", ["Year", "Topic"])
    back = read_partitioned(spark, folder, "fact_chronic_disease", fact.schema, ["Year", "Topic"])
    return back.groupBy("Year", "Topic").agg(F.count(F.lit(1)).alias("row_count"))


def keyed_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes facts and dimensions that are related by keys; returns the facts with their texts looked up."""
    folder = output_folder(spark, "keyed-star", data_dir)
    star.publish_keyed_star(_obs(spark, data_dir), folder)
    return star.read_keyed_star(spark, folder)


def gold_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_refresh_run(spark, data_dir, output_folder(spark, "refreshed-gold", data_dir))


def gold_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_publish_run(spark, data_dir, output_folder(spark, "gold", data_dir))


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.overview_job(spark, data_dir, output_folder(spark, "overview", data_dir))


def trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.trends_job(spark, data_dir, output_folder(spark, "trends", data_dir))


def disparities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.disparities_job(spark, data_dir, output_folder(spark, "disparities", data_dir))


def risk_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.risk_factor_job(spark, data_dir, output_folder(spark, "risk", data_dir))
