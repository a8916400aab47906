"""Revision bursts kept up delivery by delivery equal those found in all revisions at once."""

import pytest
from pyspark.sql import functions as F

from chronicle.plans.sql import reference_sql
from chronicle.sources import read_updates
from chronicle.streaming import bursts
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_bursts_after_monthly_deliveries_equal_reference_sql(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    updates = read_updates(spark, data_dir)
    for number in range(6):
        delivery = updates.where(F.floor((F.month("ingested_at") - 1) / 2) == number)
        bursts.take_in(delivery, number, scratch)
        if number == 3:  # replayed after a failure
            bursts.take_in(delivery, number, scratch)
    got = bursts.revision_bursts(spark, scratch)
    assert_same_rows(got.toPandas(), duckdb_result(reference_sql("revision_bursts"), data_dir))
    late = updates.where(F.unix_micros("ingested_at") - F.unix_micros("published_at") > bursts.LATEST)
    kept = bursts.late_revisions(spark, scratch)
    assert kept.exceptAll(late).isEmpty() and late.exceptAll(kept).isEmpty()
    # Closed bursts leave the open part, which holds single revisions of the last days only.
    newest = bursts._open_spans(spark, scratch, 5)
    assert newest.count() < updates.count() / 4
    assert not spark.read.parquet(f"{scratch}/closed").isEmpty()
