"""Publishing: whole-table replacement, staging hygiene, codecs and partitions."""

import os

import pytest
from pyspark.sql import functions as F

from chronicle.sinks import publish_partitioned, publish_table, publish_tables, read_published
from chronicle.sinks.publish import REPLACED, STAGING


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_replaces_whole_table_and_leaves_no_staging(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    second = spark.createDataFrame([(3, "c")], "id int, name string")
    publish_table(first, scratch, "t")
    assert _rows(read_published(spark, scratch, "t")) == [(1, "a"), (2, "b")]
    publish_table(second, scratch, "t")
    assert _rows(read_published(spark, scratch, "t")) == [(3, "c")]
    assert not os.path.exists(os.path.join(scratch, STAGING))
    # the replaced version is kept aside, whole, for rollback
    aside = os.path.join(scratch, REPLACED, "t")
    kept = os.listdir(aside)
    assert len(kept) == 1
    assert _rows(spark.read.parquet(os.path.join(aside, kept[0]))) == [(1, "a"), (2, "b")]


def test_publish_keeps_schema_and_list_values(spark, scratch):
    df = spark.createDataFrame([("Q1", ["A", "B"]), ("Q2", [])], "QuestionID string, Types array<string>")
    publish_table(df, scratch, "catalog", compression="zstd")
    back = read_published(spark, scratch, "catalog")
    assert back.schema == df.schema
    assert _rows(back) == _rows(df)
    files = [f for f in os.listdir(os.path.join(scratch, "catalog.parquet")) if f.endswith(".parquet")]
    assert files and all("zstd" in f for f in files)


def test_publish_empty_table_writes_schema_file(spark, scratch):
    empty = spark.createDataFrame([], "id int")
    publish_table(empty, scratch, "empty")
    back = read_published(spark, scratch, "empty")
    assert back.count() == 0 and back.columns == ["id"]


def test_failed_write_leaves_old_output_intact(spark, scratch):
    good = spark.createDataFrame([(1,)], "x int")
    publish_table(good, scratch, "t")
    bad = spark.range(5).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    with pytest.raises(Exception):
        publish_table(bad, scratch, "t")
    assert _rows(read_published(spark, scratch, "t")) == [(1,)]


def test_rerun_after_a_stop_between_renames_completes(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    publish_table(df, scratch, "t")
    # Simulate a run stopped after moving the old output aside: the table is absent.
    os.makedirs(os.path.join(scratch, REPLACED, "t"), exist_ok=True)
    os.rename(os.path.join(scratch, "t.parquet"), os.path.join(scratch, REPLACED, "t", "stopped.parquet"))
    publish_table(spark.createDataFrame([(2,)], "x int"), scratch, "t")
    assert _rows(read_published(spark, scratch, "t")) == [(2,)]


def test_publish_tables_counts_read_back(spark, scratch):
    tables = {
        "a": spark.range(3).toDF("v"),
        "b": spark.range(7).toDF("v"),
        "c": spark.createDataFrame([], "v long"),
    }
    counts = {r.table_name: r.row_count for r in publish_tables(tables, scratch).collect()}
    assert counts == {"a": 3, "b": 7, "c": 0}
    assert not os.path.exists(os.path.join(scratch, STAGING))


def test_partitioned_publish_replaces_only_present_partitions(spark, scratch):
    old = spark.createDataFrame([(2020, "A", 1.0), (2021, "B", 2.0), (None, None, 3.0)], "Year int, Topic string, v double")
    publish_partitioned(old, scratch, "fact", ["Year", "Topic"])
    new = spark.createDataFrame([(2020, "A", 9.0), (2020, "A", 8.0)], "Year int, Topic string, v double")
    publish_partitioned(new, scratch, "fact", ["Year", "Topic"])
    back = read_published(spark, scratch, "fact", old.schema)
    got = {tuple(r) for r in back.groupBy("Year", "Topic").count().collect()}
    assert got == {(2020, "A", 2), (2021, "B", 1), (None, None, 1)}


def test_csv_delivery_reads_like_parquet(spark, sf0001, scratch):
    """The source's CSV delivery, read with the declared schema, ingests to the same rows."""
    from chronicle.schema import OBSERVATION_SCHEMA
    from chronicle.sources import ingest, read_observations, read_table
    from tests.compare import assert_same_rows

    raw = read_observations(spark, sf0001)
    csv_dir = os.path.join(scratch, "obs_csv")
    (
        raw.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_dir)
    )
    back = read_table(spark, csv_dir, OBSERVATION_SCHEMA, fmt="csv")
    a = ingest(raw).toPandas()
    b = ingest(back).toPandas()
    assert len(a) == len(b) == raw.count()
    # CSV cannot tell an empty text from a missing one; compare the parsed analysis columns,
    # where both mean "no value".
    a = a.replace({"": None})
    b = b.replace({"": None})
    assert_same_rows(a, b)


def test_sorted_tables_are_written_in_key_order(spark, sf0001, scratch):
    """A sorted table's part files, read in name order, hold its rows in sort order."""
    import glob

    import pyarrow.parquet as pq

    from chronicle.plans import gold
    from chronicle.sources import read_observations

    gold.run_jobs(read_observations(spark, sf0001), scratch, ["trends"]).collect()

    def in_file_order(name):
        parts = sorted(glob.glob(os.path.join(scratch, f"{name}.parquet", "part-*.parquet")))
        return [row for p in parts for row in pq.read_table(p).to_pylist()]

    def key(row, cols):
        return tuple((row[c] is not None, row[c]) for c in cols)

    state = in_file_order("fact_state_trends")
    cols = ["LocationAbbr", "Topic", "YearStart"]
    assert [key(r, cols) for r in state] == sorted(key(r, cols) for r in state)
    national = in_file_order("fact_national_trends")
    assert [key(r, ["Topic", "YearStart"]) for r in national] == sorted(key(r, ["Topic", "YearStart"]) for r in national)


def test_every_frequent_key_is_split(spark):
    """Many equally frequent keys: all of them form a grid of several cells."""
    from chronicle.operators.association import pair_grid

    side = spark.createDataFrame([(k, i) for k in range(20) for i in range(10)], "k int, v int")
    grid = pair_grid(side, side, ["k"], chunk_rows=3).collect()
    assert len(grid) == 20
    assert all(row._rn == row._cn == 4 for row in grid)


def test_command_line_publishes_a_query_and_the_gold_tables(spark, sf0001, scratch, capsys):
    from chronicle.cli import main, runnable_queries

    assert "fact_state_trends" in runnable_queries()
    assert main(["query", "dim_year", "--data", sf0001, "--out", scratch], spark=spark) == 0
    assert read_published(spark, scratch, "dim_year").count() > 0
    assert main(["gold", "--data", sf0001, "--out", scratch, "--jobs", "trends"], spark=spark) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()[1:])
    assert set(printed) == {"fact_state_trends", "fact_national_trends", "data_quality_report"}
    assert main(["query", "no_such_query", "--data", sf0001, "--out", scratch], spark=spark) == 2


def test_flagged_rows_are_published_apart_without_sorting(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("a partitioned write sorts all rows"))
    rows = spark.range(10).selectExpr("id", "id % 3 = 0 AS flag")
    rows = rows.withColumn("flag", F.coalesce("flag", F.lit(False)))
    for _ in range(2):  # the second run replaces the first
        publish_table(rows, scratch, "flagged", partition_by=["flag"])
    back = read_published(spark, scratch, "flagged", rows.schema)
    assert sorted(map(tuple, back.collect())) == [(n, n % 3 == 0) for n in range(10)]
    assert [r.id for r in spark.read.parquet(f"{scratch}/flagged.parquet/flag=true").orderBy("id").collect()] == [0, 3, 6, 9]
