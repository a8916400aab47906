"""Readers for the indicator tables (CSV or Parquet, always with a declared schema)."""

from chronicle.sources.tables import (
    analysis_frame,
    ingest,
    read_catalog,
    read_csv_delivery,
    read_locations,
    read_observations,
    read_table,
    read_updates,
    table_path,
)

__all__ = [
    "analysis_frame",
    "ingest",
    "read_catalog",
    "read_csv_delivery",
    "read_locations",
    "read_observations",
    "read_table",
    "read_updates",
    "table_path",
]
