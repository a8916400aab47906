"""Places compared by their confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.schema import NATURAL_KEY

_MEASURE = [c for c in NATURAL_KEY if c != "LocationID"]


def places_clearly_apart(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """How many comparable places lie wholly above or below each place's confidence interval.

    Peers are of one type of place and have the same period, question, value type and demographic group.  Nothing
    is paired up: the limits of a group are put in order and counted on the way.  The places are dealt out by group
    once, and all steps after that keep them where they are.
    """
    limits = F.array("LowConfidenceLimit", "HighConfidenceLimit")
    typed = observations.where("LowConfidenceLimit IS NOT NULL AND HighConfidenceLimit IS NOT NULL").join(locations.select("LocationID", "LocationType"), "LocationID")
    places = typed.groupBy(*NATURAL_KEY, "LocationType").agg(F.min(F.array_min(limits)).alias("Low"), F.max(F.array_max(limits)).alias("High"))

    group = ["LocationType", *_MEASURE]
    ends = F.array(*[F.struct(F.lit(high).alias("_high"), F.col(limit).alias("_value")) for high, limit in ((False, "Low"), (True, "High"))])
    ends = places.repartition(*group).select(*NATURAL_KEY, "LocationType", F.inline(ends))
    # Touching intervals are not apart: of equal limits the low ones come first.
    so_far = Window.partitionBy(*group).orderBy("_value", "_high").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ends.select(
        "*",
        F.count_if(~F.col("_high")).over(so_far).alias("_lows"),
        F.count_if("_high").over(so_far).alias("_highs"),
        F.count_if(~F.col("_high")).over(Window.partitionBy(*group)).alias("_places"),
    )
    return counted.groupBy(*NATURAL_KEY, "LocationType").agg(
        F.min(F.when(~F.col("_high"), F.col("_value"))).alias("Low"),
        F.max(F.when(F.col("_high"), F.col("_value"))).alias("High"),
        (F.max("_places") - 1).alias("Peers"),
        F.max(F.when(F.col("_high"), F.col("_places") - F.col("_lows"))).alias("Above"),
        F.max(F.when(~F.col("_high"), F.col("_highs"))).alias("Below"),
    )
