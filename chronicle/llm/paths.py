"""Tables of a data folder, read with Spark only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
