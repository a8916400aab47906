"""Queries without a reference SQL statement, checked against brute force or invariants."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from chronicle.plans import runs
from chronicle.sources import analysis_frame


def test_approx_state_count_within_five_percent(spark, sf001):
    got = runs.approx_state_count(spark, sf001).toPandas()
    exact = (
        analysis_frame(spark, sf001)
        .groupBy("YearStart", "Topic")
        .agg(F.count_distinct("LocationAbbr").alias("n"))
        .toPandas()
    )
    m = got.merge(exact, on=["YearStart", "Topic"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert ((m.ApproxStateCount - m.n).abs() <= 0.05 * m.n).all()


def test_approx_distinct_locations_within_five_percent(spark, sf001):
    got = runs.approx_distinct_locations(spark, sf001).toPandas()
    exact = (
        analysis_frame(spark, sf001)
        .groupBy("Topic")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("LocationID").alias("n"))
        .toPandas()
    )
    m = got.merge(exact, on="Topic", how="outer")
    assert (m.Rows == m.rows).all()
    assert ((m.ApproxLocations - m.n).abs() <= 0.05 * m.n).all()


def test_approx_quartiles_are_values_with_ranks_within_one_percent(spark, sf001):
    got = runs.approx_median_prevalence(spark, sf001).toPandas()
    vals = analysis_frame(spark, sf001).where(F.col("DataValue").isNotNull()).select("Topic", "YearStart", "DataValue").toPandas()
    groups = {k: np.sort(g.DataValue.to_numpy()) for k, g in vals.groupby(["Topic", "YearStart"], dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        key = (r.Topic if r.Topic is not None else np.nan, r.YearStart if not pd.isna(r.YearStart) else np.nan)
        arr = next(v for k, v in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        n = len(arr)
        assert r.Values == n
        for p, q in ((0.25, r.ApproxP25), (0.5, r.ApproxMedian), (0.75, r.ApproxP75)):
            lo = np.searchsorted(arr, q, side="left") + 1
            hi = np.searchsorted(arr, q, side="right")
            assert lo <= hi, "quantile is not a value of the group"
            target = p * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_gold_count_reconciliation_holds(spark, sf001):
    rows = {r.Check: r for r in runs.gold_count_reconciliation(spark, sf001).collect()}
    assert set(rows) == {"missing_rate_rows", "fact_rows", "state_records", "national_records", "pair_rows"}
    assert all(r.Holds for r in rows.values())
    assert rows["missing_rate_rows"].Expected == analysis_frame(spark, sf001).count()


def test_quarantine_and_clean_rows_make_up_the_input(spark, sf001):
    from chronicle.plans import checks
    from chronicle.sources import read_observations

    raw = read_observations(spark, sf001)
    validated = checks.validated_observations(raw)
    clean = checks.clean_rows(validated)
    bad = checks.quarantined_rows(validated)
    assert clean.count() + bad.count() == raw.count()
    assert clean.columns == raw.columns
    assert clean.unionByName(validated.where("quarantined").drop("reasons", "quarantined")).exceptAll(raw).count() == 0


def test_dedup_has_one_row_per_key(spark, sf001):
    from chronicle.schema import NATURAL_KEY

    d = runs.observation_dedup(spark, sf001)
    assert d.groupBy(*NATURAL_KEY).count().where("count > 1").count() == 0
    assert d.agg(F.sum("Rows")).first()[0] == analysis_frame(spark, sf001).count()
