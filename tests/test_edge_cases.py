"""Hand-worked edge cases on tiny frames, with ANSI mode on and off.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from chronicle.plans import analytics, disparities, overview, risk, trends
from chronicle.schema import ANALYSIS_SCHEMA, CATALOG_SCHEMA
from chronicle.sources import read_table

COLS = [f.name for f in ANALYSIS_SCHEMA.fields]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def obs(spark, *rows):
    """Analysis-schema frame from dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in COLS) for r in rows], ANALYSIS_SCHEMA)


def row(**kw):
    base = {"YearStart": 2020, "LocationID": 1, "LocationAbbr": "AA", "Topic": "T", "DataValue": 1.0}
    base.update(kw)
    return base


def test_all_null_group(session):
    df = obs(session, row(DataValue=None), row(DataValue=None))
    y = trends.state_yearly_avg(df).collect()[0]
    assert y.YearlyAvgPrevalence is None and y.RecordCount == 0
    m = overview.missing_rate(df).collect()[0]
    assert m.MissingPct == 100.0 and m.FlagMissingGt20Pct is True


def test_missing_threshold_is_strict_on_rounded_pct(session):
    five = [row(LocationID=1, DataValue=v) for v in (None, 1.0, 2.0, 3.0, 4.0)]
    four = [row(LocationID=2, DataValue=v) for v in (None, 1.0, 2.0, 3.0)]
    got = {r.LocationID: (r.MissingPct, r.FlagMissingGt20Pct) for r in overview.missing_rate(obs(session, *five, *four)).collect()}
    assert got == {1: (20.0, False), 2: (25.0, True)}


def test_null_location_id_kept_with_null_flags_and_absent_from_dimension(session):
    df = obs(session, row(LocationID=None, LocationDesc="X"), row(LocationID=5, LocationDesc="Y"))
    fact = {r.LocationDesc: r for r in overview.fact_county_prevalance(df).collect()}
    assert fact["X"].LocationID is None and fact["X"].MissingPct is None and fact["X"].FlagMissingGt20Pct is None
    assert fact["Y"].MissingPct == 0.0
    assert [r.LocationID for r in overview.dim_location(df).collect()] == ["5"]


def test_best_location_record(session):
    df = obs(
        session,
        row(LocationID=1, LocationDesc="Alpha", LocationAbbr=None),
        row(LocationID=1, LocationDesc=None, LocationAbbr="AA"),
        row(LocationID=2, LocationDesc=None, LocationAbbr="BB"),
        row(LocationID=3, LocationDesc="Ab", LocationAbbr="CC"),
        row(LocationID=3, LocationDesc="Aa", LocationAbbr="CC"),
    )
    got = sorted(tuple(r) for r in overview.dim_location(df).collect())
    assert got == [("1", "Alpha", None), ("2", "2", "BB"), ("3", "Aa", "CC")]


def test_previous_row_change_across_gaps_and_zero(session):
    vals = {2018: 10.0, 2019: 0.0, 2021: 5.0, 2022: None, 2023: 8.0}
    df = obs(session, *[row(YearStart=y, DataValue=v) for y, v in vals.items()])
    got = {r.YearStart: (r.YoY_Change, r.YoY_ChangePercent) for r in trends.yoy_change(df).collect()}
    assert got == {
        2018: (None, None),
        2019: (-10.0, -100.0),
        2021: (5.0, None),
        2022: (None, None),
        2023: (None, None),
    }
    cons = {r.YearStart: r.PrevYearPrevalence for r in trends.consecutive_yoy_change(df).collect()}
    assert cons == {2018: None, 2019: 10.0, 2021: None, 2022: 5.0, 2023: None}


def test_null_state_counts_toward_expected(session):
    df = obs(session, row(LocationAbbr="AA"), row(LocationAbbr="BB"), row(LocationAbbr=None))
    assert trends.expected_state_count(df).collect()[0].ExpectedStateCount == 3
    r = trends.data_quality_report(df, record_threshold=1).collect()[0]
    assert (r.StateCount, r.QualityStatus) == (2, "MISSING_STATES")


def test_status_order(session):
    base = [row(LocationAbbr="AA", YearStart=2019), row(LocationAbbr="BB", YearStart=2019)]
    few = [row(LocationAbbr="AA", YearStart=2020) for _ in range(999)]
    many = [row(LocationAbbr="AA", YearStart=2021) for _ in range(1000)]
    got = {r.YearStart: r.QualityStatus for r in trends.data_quality_report(obs(session, *base, *few, *many)).collect()}
    assert got[2020] == "LOW_RECORDS" and got[2021] == "MISSING_STATES"


def test_national_mean_is_over_rows_not_states(session):
    df = obs(session, row(LocationAbbr="AA", DataValue=10.0), row(LocationAbbr="AA", DataValue=20.0), row(LocationAbbr="BB", DataValue=60.0))
    assert trends.fact_national_trends(df).collect()[0].NationalAvgPrevalence == 30.0


def test_demographic_labels(session):
    df = obs(
        session,
        row(StratificationCategory1="Gender", Stratification1="Male"),
        row(StratificationCategory1="Gender", Stratification1="MALE"),
        row(StratificationCategory1="gender", Stratification1="Male"),
        row(StratificationCategory1="Age", Stratification1=None),
    )
    assert disparities.demographic_rows(df).count() == 3
    dim = sorted(tuple(r) for r in disparities.dim_demographic(df).collect())
    assert dim == [("Age", None), ("Gender", "Male"), ("Gender", "Male")]
    cols = disparities.fact_disparities_pivot(df).columns
    assert cols == ["Topic", "LocationAbbr", "YearStart", "Age", "Gender_Male"]


def test_reconciliation_fans_out_per_overall_row(session):
    sub = [row(StratificationCategory1="Gender", Stratification1=g, DataValue=v) for g, v in (("Male", 10.0), ("Female", 20.0))]
    overall = [row(StratificationCategory1="Overall", Stratification1="Overall", DataValue=v) for v in (15.0, 14.0)]
    got = sorted((r.Diff, r.FlagLargeMismatch) for r in disparities.quality_disparities_report(obs(session, *sub, *overall)).collect())
    assert got == [(15.0, False), (16.0, True)]
    alone = disparities.quality_disparities_report(obs(session, *sub)).collect()
    assert len(alone) == 1 and alone[0].OverallValue is None and alone[0].FlagLargeMismatch is None


def test_risk_question_match(session):
    df = obs(
        session,
        *[row(Topic="Physical Activity", Question=q) for q in ("INACTIVE adults", "Fruit", None)],
    )
    assert [r.RiskQuestion for r in risk.risk_rows(df).collect()] == ["INACTIVE adults"]


def test_support_threshold_and_audit(session):
    aa_risk = [row(LocationID=1, LocationAbbr="AA", Topic="Physical Activity", Question="inactive", DataValue=float(i)) for i in range(5)]
    aa_cond = [row(LocationID=1, LocationAbbr="AA", Topic="Diabetes", DataValue=float(i)) for i in range(6)]
    bb_risk = [row(LocationID=2, LocationAbbr="BB", Topic="Physical Activity", Question="inactive", DataValue=1.0)]
    bb_cond = [row(LocationID=2, LocationAbbr="BB", Topic="Diabetes", DataValue=float(i)) for i in range(29)]
    df = obs(session, *aa_risk, *aa_cond, *bb_risk, *bb_cond)
    pairs = risk.fact_risk_condition_pairs(df)
    assert pairs.count() == 30 and {r.LocationAbbr for r in pairs.collect()} == {"AA"}
    audit = {r.Metric: r.Value for r in risk.quality_risk_join_report(df).collect()}
    assert audit == {
        "risk_keys": 2,
        "condition_keys": 2,
        "joined_keys": 1,
        "risk_rows": 6,
        "condition_rows": 35,
        "joined_rows": 30,
    }


def test_key_coverage_marks_only_matched_keys(session):
    df = obs(
        session,
        row(LocationID=1, Topic="Diabetes"),
        row(LocationID=2, Topic="Diabetes"),
        row(LocationID=None, Topic="Diabetes"),
        row(LocationID=1, Topic="Physical Activity", Question="inactive"),
    )
    got = {r.LocationID: r.HasRisk for r in risk.risk_key_coverage(df).collect()}
    assert got == {1: 1, 2: 0, None: 0}


def test_constant_series_gives_null_correlation(session):
    r_rows = [row(LocationID=1, Topic="Physical Activity", Question="inactive", DataValue=5.0) for _ in range(6)]
    c_rows = [row(LocationID=1, Topic="Diabetes", DataValue=float(i)) for i in range(6)]
    corr = risk.risk_condition_correlation(obs(session, *r_rows, *c_rows)).collect()
    assert len(corr) == 1 and corr[0].N == 36 and corr[0].PearsonCorr is None
    reg = risk.risk_condition_regression(obs(session, *r_rows, *c_rows)).collect()[0]
    assert reg.Slope is None and reg.Intercept is None and reg.RSquared is None


def test_null_year_dimension_row(session):
    df = obs(session, row(YearStart=None), row(YearStart=2020))
    got = {r.YearStart: (r.Date, r.Year) for r in overview.dim_year(df).collect()}
    assert got[None] == (None, None) and got[2020][1] == 2020


def test_csv_quoting_and_empty_field(session, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text('QuestionID,TopicID,Topic,Question,DataValueUnit,DataValueTypeIDs,DataSource\n'
                    'Q1,NPAW,"Nutrition, Physical Activity, and Weight Status",Q,,,S\n')
    schema = CATALOG_SCHEMA.fromJson(
        {**CATALOG_SCHEMA.jsonValue(), "fields": [f if f["name"] != "DataValueTypeIDs" else {**f, "type": "string"} for f in CATALOG_SCHEMA.jsonValue()["fields"]]}
    )
    r = read_table(session, str(path), schema).collect()[0]
    assert r.Topic == "Nutrition, Physical Activity, and Weight Status" and r.DataValueUnit is None


def test_rank_ties_share_rank(session):
    df = obs(session, *[row(LocationAbbr=s, DataValue=v) for s, v in (("AA", 5.0), ("BB", 5.0), ("CC", 1.0))])
    got = {r.LocationAbbr: r.Rank for r in analytics.state_rank_change(df).collect()}
    assert got == {"AA": 1, "BB": 1, "CC": 3}


def test_increase_streak_needs_three_consecutive_increases(session):
    vals = {2010: 1.0, 2011: 2.0, 2012: 3.0, 2013: 4.0, 2014: 1.0, 2015: 2.0, 2017: 3.0}
    df = obs(session, *[row(YearStart=y, DataValue=v) for y, v in vals.items()])
    got = [(r.StartYear, r.EndYear, r.Increases) for r in analytics.increase_streaks(df).collect()]
    assert got == [(2010, 2013, 3)]


def test_series_gaps(session):
    df = obs(session, *[row(YearStart=y) for y in (2010, 2013, 2014)])
    assert sorted(r.MissingYear for r in analytics.series_year_gaps(df).collect()) == [2011, 2012]


def test_measure_parsing(session):
    from chronicle.functions import parse_measure

    texts = [" 26.7 ", "1,694", "~", "No data", "", None, "1.5d", "NaN", "Infinity", "-3", ".5", "1e3"]
    df = session.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_measure("t").alias("v")).collect()]
    assert got == [26.7, None, None, None, None, None, None, None, None, -3.0, 0.5, 1000.0]


def test_plans_have_no_python_udfs(spark):
    df = obs(spark, row())
    for build in (risk.fact_risk_condition_pairs, disparities.disparity_gap, trends.fact_state_trends, analytics.prevalence_rollup):
        plan = build(df)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from chronicle.plans import runs

    plan = runs.risk_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(Topic" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "Geolocation" not in scan and "DataValue" in scan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    """Same rows under a random repartition, up to half-cent ties of double means."""
    from chronicle.plans import runs
    from tests.compare import assert_same_rows

    a = runs.state_yearly_avg(spark, sf0001).toPandas()
    b = trends.state_yearly_avg(runs._obs(spark, sf0001).repartition(13, F.rand(3))).toPandas()
    assert_same_rows(a, b)


def test_salted_pair_join_equals_plain_join(spark):
    """A key made hot on purpose is split over buckets; the pairs stay exactly the same."""
    from chronicle.operators.association import paired_rows
    from tests.compare import assert_same_rows

    hot_r = [row(LocationID=1, Topic="Physical Activity", Question="inactive", DataValue=float(i % 3)) for i in range(40)]
    hot_c = [row(LocationID=1, Topic="Diabetes", DataValue=float(i % 7)) for i in range(60)]
    cold = [row(LocationID=2, Topic="Diabetes", DataValue=1.0), row(LocationID=2, Topic="Physical Activity", Question="inactive")]
    df = obs(spark, *hot_r, *hot_c, *cold)
    r, c = risk.risk_rows(df), risk.condition_rows(df)
    salted = paired_rows(r, c, risk.PAIR_KEY, risk.RISK_COLS, risk.CONDITION_COLS, chunk_rows=7)
    plain = c.join(r, risk.PAIR_KEY).select(*risk.PAIR_KEY, *risk.RISK_COLS, *risk.CONDITION_COLS)
    assert salted.count() == 40 * 60 + 1
    assert_same_rows(salted.toPandas(), plain.toPandas())
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan


PUBLISHING = {
    "raw_quarantine", "observation_dedup", "table_publish", "fact_partitioned_publish", "updates_upsert_merge",
    "overview_job", "trends_job", "disparities_job", "risk_factor_job", "gold_publish_run", "state_profile_clusters",
}


def _plan_names():
    from chronicle.cli import runnable_queries

    return sorted(n for n in runnable_queries() if n not in PUBLISHING)


@pytest.mark.parametrize("name", _plan_names())
def test_query_plan_stays_in_the_jvm(spark, sf0001, name):
    """No Python UDF of any kind in any query's physical plan."""
    from chronicle.cli import runnable_queries

    plan = runnable_queries()[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_duplicate_keys_tell_null_positions_apart(spark):
    from chronicle.operators.quality import duplicate_keys

    df = spark.createDataFrame(
        [(1, None, "x", 1.0), (1, "x", None, 1.0), (1, "x", None, 1.0), (2, "y", "y", 2.0), (None, "z", "z", 3.0), (None, "z", "z", 4.0)],
        "k int, a string, b string, v double",
    )
    got = {r.k: (r.Rows, r.DistinctRows, r.DistinctValues) for r in duplicate_keys(df, ["k"], F.col("v")).collect()}
    assert got == {1: (3, 2, 1), None: (2, 2, 2)}


def test_arrival_days_are_utc_whatever_the_session_time_zone(spark, sf0001):
    from chronicle.plans import runs

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, runs.updates_late_arrivals(spark, sf0001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = sorted(map(tuple, runs.updates_late_arrivals(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_exact_quantiles_without_values(spark):
    from chronicle.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([("a", None), ("b", None)], "g string, v double")
    out = exact_quantiles(df, ["g"], "v", [0.5], ["Median"])
    assert out.columns == ["g", "Values", "Median"] and out.count() == 0
