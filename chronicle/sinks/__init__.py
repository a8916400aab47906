"""Sinks: staged, whole-table Parquet publishing."""

from chronicle.sinks.publish import (
    publish_partitioned,
    publish_table,
    publish_tables,
    published_counts,
    read_partitioned,
    read_published,
    table_location,
    tidy_staging,
)

__all__ = [
    "publish_partitioned",
    "publish_table",
    "publish_tables",
    "published_counts",
    "read_partitioned",
    "read_published",
    "table_location",
    "tidy_staging",
]
