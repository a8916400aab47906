"""CSV deliveries, exact means, and publishing that is interrupted."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronicle.functions import mean_half_up
from chronicle.plans import gold
from chronicle.plans.analytics import prevalence_rollup
from chronicle.sinks import publish, publish_partitioned, publish_table, read_partitioned, read_published
from chronicle.sources import ingest, read_csv_delivery, read_observations

SCHEMA = T.StructType([T.StructField("YearStart", T.IntegerType()), T.StructField("Topic", T.StringType()), T.StructField("Question", T.StringType()), T.StructField("LocationID", T.LongType())])


def _csv(folder: str, text: str) -> str:
    path = os.path.join(folder, "delivery.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_columns_are_found_by_name_and_quotes_are_doubled(spark, scratch):
    path = _csv(scratch, 'Question,More,LocationID,YearStart,Topic\n"Told ""you have it"", aged 18+",x,5,2010, Asthma\n"",,,2011,\n')
    rows, malformed = read_csv_delivery(spark, path, SCHEMA)
    assert [tuple(r) for r in rows.collect()] == [(2010, " Asthma", 'Told "you have it", aged 18+', 5), (2011, None, "", None)]
    assert malformed.count() == 0


def test_malformed_records_are_set_apart_unchanged(spark, scratch):
    bad = ["2010,a,q", "2010,a,q,5,6", "year,a,q,5", '2010,a,"q, r",5.5']
    path = _csv(scratch, "\n".join(["YearStart,Topic,Question,LocationID", "2010,a,q,5", *bad]) + "\n")
    rows, malformed = read_csv_delivery(spark, path, SCHEMA)
    assert [tuple(r) for r in rows.collect()] == [(2010, "a", "q", 5)]
    assert sorted(r.value for r in malformed.collect()) == sorted(bad)


def test_line_breaks_in_quotes_are_an_option(spark, scratch):
    path = _csv(scratch, 'YearStart,Topic,Question,LocationID\n2010,a,"one\ntwo",5\n')
    rows, _ = read_csv_delivery(spark, path, SCHEMA, multi_line=True)
    assert [tuple(r) for r in rows.collect()] == [(2010, "a", "one\ntwo", 5)]


@pytest.mark.parametrize("multi_line", [False, True])
def test_blank_lines_are_no_records(spark, scratch, multi_line):
    path = _csv(scratch, "\nYearStart,Topic,Question,LocationID\n2010,a,q,5\n\n  \n2011,b,q,6\n\n")
    rows, malformed = read_csv_delivery(spark, path, SCHEMA, multi_line)
    assert sorted(tuple(r) for r in rows.collect()) == [(2010, "a", "q", 5), (2011, "b", "q", 6)]
    assert malformed.isEmpty()


def test_missing_column_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="Topic"):
        read_csv_delivery(spark, _csv(scratch, "YearStart,Question,LocationID\n1,a,2\n"), SCHEMA)


def test_means_are_rounded_half_up_exactly(spark, sf001):
    obs = ingest(read_observations(spark, sf001))
    keys = ["Topic", "LocationAbbr", "YearStart"]
    got = obs.groupBy(*keys).agg(mean_half_up("DataValue", 2).alias("m"), F.collect_list("DataValue").alias("v")).collect()
    for row in got:
        total = sum((Decimal(repr(v)) for v in row.v), Decimal(0))
        want = (total / len(row.v)).quantize(Decimal("0.01"), ROUND_HALF_UP) if row.v else None
        assert row.m == (None if want is None else float(want)), row


def test_mean_of_values_with_many_digits_keeps_them(spark):
    df = spark.createDataFrame([(1e-9,), (1e22,), (-2.005,)], "v double")
    assert df.agg(mean_half_up("v", 2)).first()[0] == pytest.approx(1e22 / 3)
    assert df.where("v < 0").agg(mean_half_up("v", 2)).first()[0] == -2.01


def test_old_table_returns_when_the_new_one_cannot_be_moved_in(spark, scratch, monkeypatch):
    publish_table(spark.range(3), scratch, "t")
    rename, moves = publish._Files.rename, []

    def failing(self, src, dst):
        moves.append(src)
        if len(moves) == 2:
            raise OSError("no")
        rename(self, src, dst)

    monkeypatch.setattr(publish._Files, "rename", failing)
    with pytest.raises(OSError):
        publish_table(spark.range(5), scratch, "t")
    assert read_published(spark, scratch, "t").count() == 3


def test_stopped_run_is_tidied_by_its_repetition(spark, sf0001, scratch):
    raw = read_observations(spark, sf0001)
    first, second = gold.StagedInput(raw, scratch), gold.StagedInput(raw, scratch)
    first.__enter__()  # a run that never ends
    with second as staged:
        assert staged.count() == raw.count()
    assert not publish._Files(spark, scratch).exists(first._path)


def test_missing_staging_folder_is_no_error(spark, scratch):
    publish.tidy_staging(spark, scratch)


def test_partitioned_tables_without_rows_and_with_empty_texts(spark, scratch):
    df = spark.createDataFrame([("", 1), (None, 2), ("a", 3)], "k string, v int")
    publish_table(df.where("v > 5"), scratch, "none", partition_by=["k"])
    publish_partitioned(df, scratch, "t", ["k"])
    back = read_partitioned(spark, scratch, "t", df.schema, ["k"])
    assert sorted(back.collect(), key=lambda r: r.v) == df.collect()


def test_rollup_of_nothing_has_one_row(spark, sf0001):
    rows = prevalence_rollup(ingest(read_observations(spark, sf0001)).limit(0)).collect()
    assert [(r.Level, r.Records, r.MeanValue) for r in rows] == [("all", 0, None)]


def test_a_line_is_parsed_once(spark, scratch):
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    with open(f"{scratch}/rows.csv", "w") as file:
        file.write("year,id,name\n2020,1,a\n,2,b\nx,3,c\n2021,4\n")
    rows, malformed = read_csv_delivery(spark, f"{scratch}/rows.csv", schema)
    for part, size in ((rows, 2), (malformed, 2)):
        assert part.count() == size
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_csv") == 1, plan
