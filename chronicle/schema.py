"""Declared schemas of the indicator tables.

Every reader in the library applies one of these schemas, so column types
are fixed by code rather than inferred from whatever file arrives.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw observation columns in delivery order (the source's CSV header).
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("YearStart", _I),
    ("YearEnd", _I),
    ("LocationAbbr", _S),
    ("LocationDesc", _S),
    ("DataSource", _S),
    ("Topic", _S),
    ("Question", _S),
    ("Response", _S),
    ("DataValueUnit", _S),
    ("DataValueType", _S),
    ("DataValue", _S),
    ("DataValueAlt", _D),
    ("DataValueFootnoteSymbol", _S),
    ("DatavalueFootnote", _S),
    ("LowConfidenceLimit", _D),
    ("HighConfidenceLimit", _D),
    ("StratificationCategory1", _S),
    ("Stratification1", _S),
    ("StratificationCategory2", _S),
    ("Stratification2", _S),
    ("Geolocation", _S),
    ("LocationID", _L),
    ("TopicID", _S),
    ("QuestionID", _S),
    ("ResponseID", _S),
    ("DataValueTypeID", _S),
    ("StratificationCategoryID1", _S),
    ("StratificationID1", _S),
]
OBSERVATION_SCHEMA = _struct(OBSERVATION_FIELDS)

# Revision feed: four delivery columns, then the observation columns.
UPDATE_SCHEMA = _struct(
    [
        ("update_id", _L),
        ("change_type", _S),
        ("published_at", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
    ]
    + OBSERVATION_FIELDS
)

LOCATION_SCHEMA = _struct(
    [
        ("LocationID", _L),
        ("LocationAbbr", _S),
        ("LocationDesc", _S),
        ("LocationType", _S),
        ("ParentLocationID", _L),
        ("Latitude", _D),
        ("Longitude", _D),
    ]
)

CATALOG_SCHEMA = _struct(
    [
        ("QuestionID", _S),
        ("TopicID", _S),
        ("Topic", _S),
        ("Question", _S),
        ("DataValueUnit", _S),
        ("DataValueTypeIDs", T.ArrayType(_S, True)),
        ("DataSource", _S),
    ]
)

# The nine columns the analysis jobs use, after the measure is parsed.
ANALYSIS_SCHEMA = _struct(
    [
        ("YearStart", _I),
        ("LocationID", _L),
        ("LocationAbbr", _S),
        ("LocationDesc", _S),
        ("Topic", _S),
        ("Question", _S),
        ("DataValue", _D),
        ("StratificationCategory1", _S),
        ("Stratification1", _S),
    ]
)
ANALYSIS_COLUMNS = [f.name for f in ANALYSIS_SCHEMA.fields]

# Natural key of one observation. It is not enforced by the source.
NATURAL_KEY = [
    "YearStart",
    "YearEnd",
    "LocationID",
    "QuestionID",
    "DataValueTypeID",
    "StratificationCategoryID1",
    "StratificationID1",
]

# Table name -> declared schema, for readers that take a folder of tables.
TABLE_SCHEMAS = {
    "indicator_obs": OBSERVATION_SCHEMA,
    "indicator_updates": UPDATE_SCHEMA,
    "location_lookup": LOCATION_SCHEMA,
    "indicator_catalog": CATALOG_SCHEMA,
}
