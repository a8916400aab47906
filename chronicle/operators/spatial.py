"""Neighbourhoods of points on the Earth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points given in degrees, by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half_lat, half_lon = F.sin((lat2 - lat1) / 2), F.sin((lon2 - lon1) / 2)
    part = half_lat * half_lat + F.cos(lat1) * F.cos(lat2) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def pairs_within(points: DataFrame, id_col: str, lat_col: str, lon_col: str, radius_km: float) -> DataFrame:
    """All (id, neighbour) at most ``radius_km`` apart, each point with itself included.

    Points are put into cubes of the radius' edge around the Earth's centre, so neighbours lie in the same or
    an adjoining cube at every latitude, also across the date line.  Only those are compared.
    """
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = [F.floor(v * (EARTH_RADIUS_KM / radius_km)).alias(f"c{a}") for a, v in axes.items()]
    own = points.select(F.col(id_col).alias("id"), F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"), *cells)
    around = own.select(F.col("id").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "cx", "cy", "cz")
    for c in ("cx", "cy", "cz"):
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    near = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= radius_km
    return own.join(around, ["cx", "cy", "cz"]).where(near).select("id", "neighbour")
