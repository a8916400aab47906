"""Table readers.

Each reader applies the declared schema from :mod:`chronicle.schema`; there is
no type inference.  Parquet is the columnar default; CSV (the source's own
delivery format) is read with a header and the same schema.  Projection and
filters written after these readers reach the scan through Catalyst, so a job
that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronicle.functions import parse_measure
from chronicle.schema import ANALYSIS_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
) -> DataFrame:
    """Read ``path`` as Parquet or CSV with ``schema``.

    ``fmt`` defaults to the file extension (``.csv`` -> CSV, else Parquet).
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv_delivery(spark, path, schema)[0]
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv_delivery(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of a CSV delivery, and the text of its malformed records.

    Columns are found by the names in the header, in any order; others are
    ignored, and a missing one raises ``ValueError``.  Quotes inside a quoted
    text are doubled, an empty field is NULL, and spaces are kept.  A record
    is malformed if its number of fields differs from the header's, or if a
    whole-number column holds anything else.  Blank lines are no records.
    ``multi_line`` accepts line breaks inside quotes; it is off by default, as Spark then reads each file
    in one task.
    """
    quoting = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    quoting["nullValue"] = "\0"  # what an empty field becomes; a quoted empty text stays one
    names = spark.read.options(**quoting, header=True, enforceSchema=False).csv(path).columns
    if missing := [f.name for f in schema.fields if f.name not in names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    # Every field comes as text first; the last column gets records of another length.
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))] + [T.StructField("wrong", T.StringType())])
    quoting["columnNameOfCorruptRecord"] = "wrong"
    if multi_line:
        found = spark.read.schema(texts).options(**quoting, header=True, multiLine=True).csv(path)
        found = found.select(F.struct(*texts.names).alias("row")).withColumn("value", F.coalesce("row.wrong", F.to_csv(F.col("row").dropFields("wrong"), quoting))).where(F.trim("value") != "")
        found = found.select("value", "row.*")
    else:
        lines = spark.read.text(path).where(F.trim("value") != "")
        header = lines.first()  # every file of a delivery starts with it
        lines = lines.where(F.col("value") != F.lit(header.value if header else ""))
        row = F.from_csv("value", texts.simpleString()[7:-1].replace(":", " "), quoting)
        # As a generator's output the fields are columns; a filter on a struct would parse the line again for each field.
        found = lines.select("value", F.inline(F.array(row)))
    typed = {f.name: F.col(f"c{names.index(f.name)}").try_cast(f.dataType) for f in schema.fields}
    whole = [f.name for f in schema.fields if isinstance(f.dataType, T.IntegralType)]
    malformed = F.col("wrong").isNotNull()
    for name in whole:
        malformed = malformed | (F.col(f"c{names.index(name)}").isNotNull() & typed[name].isNull())
    return found.where(~malformed).select(*[c.alias(n) for n, c in typed.items()]), found.where(malformed).select("value")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "indicator_obs"), TABLE_SCHEMAS["indicator_obs"])


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "indicator_updates"), TABLE_SCHEMAS["indicator_updates"]
    )


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "location_lookup"), TABLE_SCHEMAS["location_lookup"]
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "indicator_catalog"), TABLE_SCHEMAS["indicator_catalog"]
    )


def ingest(raw: DataFrame) -> DataFrame:
    """Keep the nine analysis columns and parse the measure.

    Rows are never dropped; text is kept exactly (no trimming or case change);
    ``DataValue`` becomes a double, NULL where the source did not deliver a
    number (``~``, ``No data``, blank, ``12,345``).
    """
    cols = []
    for field in ANALYSIS_SCHEMA.fields:
        if field.name == "DataValue":
            cols.append(parse_measure(F.col("DataValue").cast("string")).alias("DataValue"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column, parsed observation frame every analysis job starts from."""
    return ingest(read_observations(spark, data_dir))
