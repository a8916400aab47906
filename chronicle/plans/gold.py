"""Publishing jobs: the four analysis jobs and the full gold-layer run.

Each job reads the raw observations with the declared schema once, stages
the parsed nine-column frame as a Parquet table in the cluster's shared
folder (which cuts lineage, survives executor loss and lets every table read
only the columns it needs), builds its tables from that staged frame and
publishes each table whole.  The staged frame is removed at the end; it is
made by the same run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronicle.plans import disparities, overview, risk, trends
from chronicle.plans.checks import supported_pair_count
from chronicle.plans.revisions import refreshed_observations
from chronicle.session import shared_dir
from chronicle.sinks import publish_tables, published_counts, tidy_staging
from chronicle.schema import ANALYSIS_SCHEMA, OBSERVATION_SCHEMA
from chronicle.sources import ingest, read_csv_delivery, read_observations, read_updates

# The delivered columns that the jobs need.
ANALYSIS_INPUT = T.StructType([OBSERVATION_SCHEMA[f.name] for f in ANALYSIS_SCHEMA.fields])

TableBuilder = Callable[..., dict[str, DataFrame]]

JOBS: dict[str, TableBuilder] = {
    "overview": overview.tables,
    "trends": trends.tables,
    "disparities": disparities.tables,
    "risk": risk.tables,
}


class StagedInput:
    """Context manager: the parsed observation frame written once to shared storage.

    The copy is named after the folder that the run publishes into, so a run
    that was stopped is tidied up by its repetition.
    """

    def __init__(self, raw: DataFrame, output_dir: str):
        self.raw = raw
        name = hashlib.sha256(output_dir.rstrip("/").encode()).hexdigest()[:32]
        self._path = f"{shared_dir(raw.sparkSession)}/chronicle/staged-input/{name}"

    def __enter__(self) -> DataFrame:
        parsed = ingest(self.raw)
        try:
            parsed.write.mode("overwrite").parquet(self._path)
        except Exception:
            self._remove()
            raise
        return parsed.sparkSession.read.schema(parsed.schema).parquet(self._path)

    def _remove(self) -> None:
        """Delete the staged copy, which this run wrote."""
        spark = self.raw.sparkSession
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def __exit__(self, *exc) -> None:
        self._remove()


def run_jobs(
    raw: DataFrame,
    output_dir: str,
    jobs: list[str],
    compression: str = "snappy",
    parallelism: int = 4,
) -> DataFrame:
    """Build and publish the tables of ``jobs`` from one read of ``raw``.

    The jobs run concurrently (each builds its tables, which may run a small
    discovery job such as the pivot's labels, and publishes them), so one
    job's planning overlaps another's writes.  Returns (table_name,
    row_count) read back from the published outputs; that frame reads only
    the published tables, so it stays valid after the staged input is
    removed.
    """
    spark = raw.sparkSession
    with StagedInput(raw, output_dir) as obs:

        def one(job: str) -> list[str]:
            # Intermediates that several of the job's tables reuse are kept
            # for the job's duration (recomputed from the staged input if an
            # executor holding them is lost) and released afterwards.
            kept: list[DataFrame] = []

            def share(df: DataFrame) -> DataFrame:
                kept.append(df.persist())
                return kept[-1]

            try:
                tables = JOBS[job](obs, share)
                publish_tables(tables, output_dir, compression=compression, parallelism=2, tidy=False)
            finally:
                for df in kept:
                    df.unpersist()
            return list(tables)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            names = [n for published in pool.map(one, jobs) for n in published]
    tidy_staging(spark, output_dir)
    return published_counts(spark, output_dir, names)


def csv_gold_run(spark: SparkSession, csv_path: str, output_dir: str, jobs: list[str] | None = None, **kw) -> DataFrame:
    """The gold tables from the source's CSV delivery.

    Malformed records feed no table; their text is written unchanged to
    ``<output_dir>/malformed_records``.
    """
    rows, malformed = read_csv_delivery(spark, csv_path, ANALYSIS_INPUT)
    malformed.write.mode("overwrite").text(f"{output_dir.rstrip('/')}/malformed_records")
    return run_jobs(rows, output_dir, jobs or list(JOBS), **kw)


def gold_publish_run(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    """All fifteen gold tables from one read of the raw observations."""
    return run_jobs(read_observations(spark, data_dir), output_dir, list(JOBS), **kw)


def unpublished_counts(raw: DataFrame, output_dir: str) -> DataFrame:
    """(table_name, row_count) of all gold tables of ``raw``, without publishing them; the pairs are counted, not built."""
    with StagedInput(raw, f"{output_dir.rstrip('/')}/unpublished") as obs:
        counts = {name: table.agg(F.count(F.lit(1)).alias("n")) for build in JOBS.values() for name, table in build(obs).items()}
        pairs = supported_pair_count(risk.risk_rows(obs), risk.condition_rows(obs))
        counts["fact_risk_condition_pairs"] = pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("n"))

        def one(item: tuple[str, DataFrame]) -> tuple[str, int]:
            return item[0], item[1].first().n

        with ThreadPoolExecutor(max_workers=4) as pool:
            return raw.sparkSession.createDataFrame(list(pool.map(one, counts.items())), "table_name string, row_count long")


def gold_refresh_run(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    """All gold tables from the observations with the delivered revisions applied.

    Returns table_name, rows_before (without the revisions) and rows_after (read back).  A rerun with the same
    revisions gives the same tables.
    """
    base = read_observations(spark, data_dir)
    before = unpublished_counts(base, output_dir).withColumnRenamed("row_count", "rows_before")
    after = run_jobs(refreshed_observations(base, read_updates(spark, data_dir)), output_dir, list(JOBS), **kw)
    return before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def overview_job(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    return run_jobs(read_observations(spark, data_dir), output_dir, ["overview"], **kw)


def trends_job(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    return run_jobs(read_observations(spark, data_dir), output_dir, ["trends"], **kw)


def disparities_job(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    return run_jobs(read_observations(spark, data_dir), output_dir, ["disparities"], **kw)


def risk_factor_job(spark: SparkSession, data_dir: str, output_dir: str, **kw) -> DataFrame:
    return run_jobs(read_observations(spark, data_dir), output_dir, ["risk"], **kw)
