"""Stored yearly summaries that answer questions about any range of years without reading the observations again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.sinks import publish_table, read_published

#: Sizes of the sketches: places are counted to about 1 %, and a quantile's rank is right to about 0.5 % of the values.
PLACES_LOG_SIZE, VALUES_SIZE = 14, 800


def yearly_summaries(observations: DataFrame) -> DataFrame:
    """One row per topic and year: the number of values, and mergeable sketches of the places and of the values."""
    return observations.where("YearStart IS NOT NULL").groupBy("Topic", "YearStart").agg(
        F.count("DataValue").alias("Values"),
        F.hll_sketch_agg("LocationID", PLACES_LOG_SIZE).alias("Places"),
        F.kll_sketch_agg_double("DataValue", VALUES_SIZE).alias("Distribution"),
    )


def year_ranges(summaries: DataFrame) -> DataFrame:
    """Places and quartiles for every range of years that a topic has, from the yearly summaries alone.

    A range that ends a year later takes in one more summary, so the work depends on topics and years only.
    """
    first = summaries.select(F.col("Topic").alias("_topic"), F.col("YearStart").alias("FromYear"))
    spans = summaries.join(first, F.col("Topic").eqNullSafe(F.col("_topic")) & (F.col("FromYear") <= F.col("YearStart")))
    so_far = Window.partitionBy("Topic", "FromYear").orderBy("YearStart").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        "Topic",
        "FromYear",
        F.col("YearStart").alias("ToYear"),
        F.sum("Values").over(so_far).alias("Values"),
        F.hll_union_agg("Places").over(so_far).alias("_places"),
        F.kll_merge_agg_double("Distribution", VALUES_SIZE).over(so_far).alias("_values"),
    )
    quartiles = {"ApproxP25": 0.25, "ApproxMedian": 0.5, "ApproxP75": 0.75}
    return merged.select(
        "Topic",
        "FromYear",
        "ToYear",
        "Values",
        F.hll_sketch_estimate("_places").alias("ApproxLocations"),
        *[F.when(F.col("Values") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(p))).alias(name) for name, p in quartiles.items()],
    )


def year_range_summaries(observations: DataFrame, folder: str) -> DataFrame:
    """Store the yearly summaries in ``folder`` and answer every range of years from what is stored."""
    publish_table(yearly_summaries(observations), folder, "yearly_summaries")
    return year_ranges(read_published(observations.sparkSession, folder, "yearly_summaries"))
