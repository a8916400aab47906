"""Hot and cold spots: counties whose surroundings lie above or below all counties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.functions import parse_measure, round_half_up
from chronicle.operators.spatial import pairs_within

RADIUS_KM = 150.0
MEASURE = ["QuestionID", "DataValueTypeID"]


def county_hot_spots(raw: DataFrame, locations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Getis-Ord score of every county and measure against the counties within ``radius_km``.

    A county's value is the mean of its values of the measure.  The score says by how many standard errors the
    mean of its neighbourhood, itself included, differs from that of all counties; high ones are hot spots.  It
    is NULL where every county is a neighbour, or where all have the same value.  Counties without coordinates
    are left out.
    """
    county = (F.col("LocationType") == "County") & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    counties = locations.where(county).dropDuplicates(["LocationID"]).select("LocationID", "Latitude", "Longitude")
    values = raw.where(F.col("QuestionID").isNotNull() & F.col("DataValueTypeID").isNotNull())
    values = values.select("LocationID", *MEASURE, parse_measure("DataValue").alias("v")).where("v IS NOT NULL")
    means = values.groupBy("LocationID", *MEASURE).agg(F.avg("v").alias("MeanValue")).join(counties.select("LocationID"), "LocationID")

    near = pairs_within(counties, "LocationID", "Latitude", "Longitude", radius_km)
    around = (
        near.join(means.withColumnRenamed("LocationID", "neighbour"), "neighbour")
        .groupBy(F.col("id").alias("LocationID"), *MEASURE)
        .agg(F.count(F.lit(1)).alias("Neighbours"), F.avg("MeanValue").alias("NeighbourMean"))
    )
    overall = means.groupBy(*MEASURE).agg(F.count(F.lit(1)).alias("n"), F.avg("MeanValue").alias("m"), F.stddev_pop("MeanValue").alias("s"))
    n, k, m, s = (F.col(c) for c in ("n", "Neighbours", "m", "s"))
    # Equal means can differ in their last digit, which is no spread.
    scored = (k < n) & (s > F.abs(m) * 1e-12)
    score = F.when(scored, (F.col("NeighbourMean") - m) / (s * F.sqrt((n - k) / (k * (n - 1)))))
    return means.join(around, ["LocationID", *MEASURE]).join(overall, MEASURE).select(
        "LocationID", *MEASURE, "MeanValue", "Neighbours", "NeighbourMean", round_half_up(score, 4).alias("Score")
    )
