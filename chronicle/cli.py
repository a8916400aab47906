"""Command line: ``spark-submit -m chronicle <command>`` or ``python -m chronicle <command>``.

Commands:

* ``list`` – the runnable queries;
* ``gold --data DIR --out DIR [--jobs overview,trends,disparities,risk]`` – publish the gold tables
  from one read of the raw observations and print what was published;
* ``query NAME --data DIR --out DIR`` – run one query and publish its result as ``<out>/<NAME>.parquet``;
* ``stream latest|monitor --landing DIR --out DIR --checkpoint DIR [--every 5 minutes]`` – run a revision-feed
  stream over a landing folder; without ``--every`` it processes what has landed and stops.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are the ones
``spark-submit`` (or ``spark-defaults.conf``) supplies.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronicle.plans import gold, runs
from chronicle.sinks import publish_table, read_published
from chronicle.sources import read_observations
from chronicle.streaming import updates as streams


def runnable_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of :mod:`chronicle.plans.runs` taking ``(spark, data_dir)``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="chronicle", description="Indicator analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable queries")
    g = sub.add_parser("gold", help="publish the gold tables")
    g.add_argument("--data", required=True, help="folder holding indicator_obs.parquet, or a CSV delivery (a path ending in .csv)")
    g.add_argument("--out", required=True, help="folder to publish into")
    g.add_argument("--jobs", default=",".join(gold.JOBS), help="comma-separated subset of " + ",".join(gold.JOBS))
    g.add_argument("--compression", default="snappy")
    q = sub.add_parser("query", help="run one query and publish its result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--compression", default="snappy")
    st = sub.add_parser("stream", help="run a revision-feed stream")
    st.add_argument("job", choices=["latest", "monitor"])
    st.add_argument("--landing", required=True, help="folder where revision files land")
    st.add_argument("--out", required=True, help="folder for the stream's change log")
    st.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    st.add_argument("--every", default=None, help="trigger interval, e.g. '5 minutes'; omit to drain and stop")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(runnable_queries())))
        return 0
    spark = spark or SparkSession.builder.appName("chronicle").getOrCreate()
    if args.command == "gold":
        jobs = [j for j in args.jobs.split(",") if j]
        unknown = [j for j in jobs if j not in gold.JOBS]
        if unknown:
            print(f"unknown jobs: {', '.join(unknown)}", file=sys.stderr)
            return 2
        if args.data.lower().endswith(".csv"):
            counts = gold.csv_gold_run(spark, args.data, args.out, jobs, compression=args.compression)
        else:
            counts = gold.run_jobs(read_observations(spark, args.data), args.out, jobs, compression=args.compression)
        for row in counts.collect():
            print(f"{row.table_name}\t{row.row_count}")
        return 0
    if args.command == "stream":
        start = streams.start_latest_revisions if args.job == "latest" else streams.start_ingest_monitor
        query = start(
            spark, args.landing, args.out, args.checkpoint,
            available_now=args.every is None, processing_time=args.every,
        )
        query.awaitTermination()
        return 0
    queries = runnable_queries()
    if args.name not in queries:
        print(f"unknown query {args.name!r}; see `chronicle list`", file=sys.stderr)
        return 2
    publish_table(queries[args.name](spark, args.data), args.out, args.name, compression=args.compression)
    print(f"{args.name}\t{read_published(spark, args.out, args.name).count()}")
    return 0
