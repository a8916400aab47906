"""Publishing tables as named Parquet outputs.

A table is published as ``<folder>/<name>.parquet`` (a Parquet dataset
directory written in parallel by all tasks).  Publishing is staged:

1. Spark writes the new rows to ``<folder>/_staging/<name>.parquet``
   (overwrite mode, so debris of an interrupted earlier attempt at the same
   name is replaced by Spark's commit protocol);
2. the staging output is checked to hold at least one data file;
3. an existing ``<name>.parquet`` is renamed to
   ``<folder>/_replaced/<name>/<stamp>.parquet`` (kept, not deleted, so an
   operator can roll back; prune by your own retention rule);
4. the staging output is renamed to ``<name>.parquet``.

Readers therefore see the complete old rows or the complete new rows, never
a mix.  All file operations go through the Hadoop ``FileSystem`` of the
path, so any file system the cluster mounts works (HDFS, ABFS, GCS, local);
on object stores without atomic rename the swap is a copy, which is still
never a mix because the target is only written by the final rename.  One
writer publishes a given table name at a time (different names may be
published concurrently).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING = "_staging"
REPLACED = "_replaced"
# Stands for an empty text in the name of a partition folder.
EMPTY_TEXT = "__EMPTY_TEXT__"


class _Files:
    """Thin access to the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def names(self, p: str) -> list[str]:
        """Names of what lies in a folder; none if it does not exist."""
        return [st.getPath().getName() for st in self.fs.listStatus(self.path(p))] if self.exists(p) else []

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def has_data_file(self, p: str) -> bool:
        """Whether ``p`` holds a data file (not ``_``/``.`` metadata), stopping at the first one.

        Partition folders are searched depth-first, so a large partitioned
        output is not listed in full on the driver.
        """
        if not self.exists(p):
            return False
        folders = []
        entries = self.fs.listStatusIterator(self.path(p))
        while entries.hasNext():
            st = entries.next()
            name = st.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if st.isFile():
                return True
            folders.append(f"{p}/{name}")
        return any(self.has_data_file(f) for f in folders)

    def remove_if_empty(self, p: str) -> None:
        """Remove a folder only when it holds nothing; it may be gone, or in use again, by then."""
        try:
            if len(self.fs.listStatus(self.path(p))) == 0:
                self.fs.delete(self.path(p), False)
        except Py4JJavaError as exc:
            if self.exists(p) and len(self.fs.listStatus(self.path(p))) == 0:
                raise exc


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def publish_table(
    df: DataFrame,
    folder: str,
    name: str,
    compression: str = "snappy",
    partition_by: Sequence[str] | None = None,
    tidy: bool = True,
) -> str:
    """Write ``df`` as ``<folder>/<name>.parquet``, replacing any earlier output whole.

    Raises ``FileNotFoundError`` when the write produced no data file; a
    partitioned table without rows has none and is published empty.  If the
    new output cannot be moved in, the old one is moved back first.  ``tidy``
    removes the staging folder when it is left empty.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    files = _Files(spark, folder)
    target = table_location(folder, name)
    staging_root = f"{folder}/{STAGING}"
    staging = f"{staging_root}/{name}.parquet"

    if partition_by and _is_flag(df.schema, partition_by):
        # Two writes need no sorting by folder, which would spill every row of a large table.
        (flag,) = partition_by
        for value in (False, True):
            part = df.where(F.col(flag) == F.lit(value)).drop(flag)
            part.write.mode("overwrite").option("compression", compression).parquet(f"{staging}/{flag}={str(value).lower()}")
    else:
        writer = df.write.mode("overwrite").option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)

    if not files.has_data_file(staging) and not (partition_by and files.exists(staging)):
        raise FileNotFoundError(f"no Parquet data file was written for table {name!r} in {staging}")

    aside = None
    if files.exists(target):
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
        files.mkdirs(f"{folder}/{REPLACED}/{name}")
        aside = f"{folder}/{REPLACED}/{name}/{stamp}.parquet"
        files.rename(target, aside)
    try:
        files.rename(staging, target)
    except Exception:
        if aside is not None and not files.exists(target):
            files.rename(aside, target)
        raise
    if tidy:
        files.remove_if_empty(staging_root)
    return target


def publish_partitioned(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str],
    compression: str = "snappy",
) -> str:
    """Write ``df`` into ``<folder>/<name>.parquet`` partitioned by ``partition_by``.

    Only partitions present in ``df`` are replaced (dynamic partition
    overwrite); other partitions of an earlier run stay untouched.  Spark
    writes each new partition to its own staging area and moves it in at job
    commit.  Rows are first rebalanced by the partition columns so each
    partition gets few files (AQE splits a skewed value over several tasks);
    without it every task would write a file into every partition it meets.
    A folder cannot be named by an empty text, so that one is written as
    ``EMPTY_TEXT``; :func:`read_partitioned` turns it back.
    """
    target = table_location(folder, name)
    folders = df.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in _text_columns(df.schema, partition_by)})
    (
        folders.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_by)
        .parquet(target)
    )
    return target


def read_published(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_location(folder, name))


def _text_columns(schema: T.StructType, names: Iterable[str]) -> list[str]:
    return [c for c in names if isinstance(schema[c].dataType, T.StringType)]


def _is_flag(schema: T.StructType, names: Sequence[str]) -> bool:
    """Whether the names are those of one boolean column that is never NULL."""
    return len(names) == 1 and isinstance(schema[names[0]].dataType, T.BooleanType) and not schema[names[0]].nullable


def read_partitioned(spark: SparkSession, folder: str, name: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """The rows of :func:`publish_partitioned`, empty texts in partition columns included."""
    back = read_published(spark, folder, name, schema)
    return back.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in _text_columns(schema, partition_by)}).select(*schema.names)


def published_counts(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """(table_name, row_count) of published tables, read back from their outputs."""
    frames = [
        read_published(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.col("row_count").cast("long")
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tidy_staging(spark: SparkSession, folder: str) -> None:
    """Remove the folder's staging area if nothing is left in it."""
    _Files(spark, folder).remove_if_empty(f"{folder.rstrip('/')}/{STAGING}")


def publish_tables(
    tables: dict[str, DataFrame],
    folder: str,
    compression: str = "snappy",
    parallelism: int = 4,
    tidy: bool = True,
) -> DataFrame:
    """Publish the tables and return their read-back row counts.

    Up to ``parallelism`` tables are written at once: each write is its own
    Spark job, submitted from its own thread, so small tables fill the
    cluster's idle slots instead of queueing behind large ones.  Every table
    is still replaced whole on its own.  Runs that publish into one folder at
    the same time leave ``tidy`` off and call :func:`tidy_staging` at the end.
    """

    def one(item: tuple[str, DataFrame]) -> str:
        name, df = item
        return publish_table(df, folder, name, compression=compression, tidy=False)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, tables.items()))
    spark = next(iter(tables.values())).sparkSession
    if tidy:
        tidy_staging(spark, folder)
    return published_counts(spark, folder, list(tables))
