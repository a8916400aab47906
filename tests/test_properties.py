"""Property tests: the measure parser and the summary-based pair statistics against brute force."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chronicle.functions import parse_measure
from chronicle.operators.association import key_pair_moments, pooled_pair_stats, pearson, least_squares

decimal_text = st.builds(
    lambda sign, whole, frac, pad_l, pad_r: f"{' ' * pad_l}{sign}{whole}{('.' + frac) if frac else ''}{' ' * pad_r}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=10**6),
    st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=4)),
    st.integers(min_value=0, max_value=2),
    st.integers(min_value=0, max_value=2),
)
junk_text = st.one_of(
    st.sampled_from(["~", "No data", "", "  ", "NaN", "Infinity", "1.5d", "2f", "0x10", "1,234", "12,345.6", "--1"]),
    st.text(alphabet="abcxyz,~ ", min_size=1, max_size=6),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(decimal_text, min_size=1, max_size=20), st.lists(junk_text, max_size=10))
def test_parse_measure_matches_python(spark, good, bad):
    texts = good + bad
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_measure("t").alias("v")).collect()]
    want = [float(t) for t in good] + [None] * len(bad)
    assert all((g is None and w is None) or (g is not None and w is not None and math.isclose(g, w)) for g, w in zip(got, want))


pair_rows = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["R1", "R2"]), st.floats(-50, 50).map(lambda x: round(x, 1))),
    min_size=1,
    max_size=25,
)
cond_rows = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["C1", "C2"]), st.floats(-50, 50).map(lambda x: round(x, 1))),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(pair_rows, cond_rows)
def test_summary_statistics_equal_brute_force_over_pairs(spark, risk_rows, cond_rows):
    risk = spark.createDataFrame(risk_rows, "k int, RiskTopic string, RiskValue double")
    cond = spark.createDataFrame(cond_rows, "k int, ConditionTopic string, ConditionValue double")
    stats = pooled_pair_stats(key_pair_moments(risk, cond, ["k"]), ["RiskTopic", "ConditionTopic"])
    got = {
        (r.RiskTopic, r.ConditionTopic): r
        for r in stats.select("RiskTopic", "ConditionTopic", "N", pearson(stats, digits=None), *least_squares(stats)).collect()
    }
    pairs = [(rt, ct, x, y) for (kr, rt, x) in risk_rows for (kc, ct, y) in cond_rows if kr == kc]
    groups = {}
    for rt, ct, x, y in pairs:
        groups.setdefault((rt, ct), []).append((x, y))
    assert set(got) == set(groups)
    for g, xy in groups.items():
        x = np.array([a for a, _ in xy])
        y = np.array([b for _, b in xy])
        r = got[g]
        assert r.N == len(xy)
        if len(xy) >= 2 and x.min() != x.max() and y.min() != y.max():
            assert math.isclose(r.PearsonCorr, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-9)
            slope, intercept = np.polyfit(x, y, 1)
            assert math.isclose(r.Slope, slope, rel_tol=1e-7, abs_tol=1e-7)
            assert math.isclose(r.Intercept, intercept, rel_tol=1e-7, abs_tol=1e-6)
        else:
            assert r.PearsonCorr is None


groups_and_values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3), st.one_of(st.none(), st.integers(-20, 20).map(float))),
    min_size=1,
    max_size=80,
)


@settings(max_examples=15, deadline=None)
@given(groups_and_values, st.integers(0, 200))
def test_exact_quantiles_equal_numpy(spark, rows, hot):
    """Includes a group holding most rows, NULL group keys and repeated values."""
    from chronicle.operators.quantiles import exact_quantiles

    rows = rows + [("hot", 0, float(i % 17)) for i in range(hot)]
    df = spark.createDataFrame(rows, "g string, y int, v double")
    got = {
        (r.g, r.y): r
        for r in exact_quantiles(df, ["g", "y"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()
    }
    want = {}
    for g, y, v in rows:
        if v is not None:
            want.setdefault((g, y), []).append(v)
    assert set(got) == set(want)
    for k, vals in want.items():
        arr = np.array(vals)
        assert got[k].Values == len(vals)
        for p, q in ((0.25, got[k].q1), (0.5, got[k].q2), (0.75, got[k].q3)):
            assert math.isclose(q, float(np.quantile(arr, p)), rel_tol=1e-12, abs_tol=1e-9)


location_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from(["Ab", "Aa", "B", "Abc", " Aa", "aa"])),
        st.one_of(st.none(), st.sampled_from(["QA", "QB", "qa"])),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=20, deadline=None)
@given(location_rows)
def test_best_location_record_equals_python_ranking(spark, rows):
    from chronicle.operators.dimensions import best_location_record

    df = spark.createDataFrame(rows, "LocationID long, LocationDesc string, LocationAbbr string")
    got = {r.LocationID: (r.LocationDesc, r.StateAbbr) for r in best_location_record(df).collect()}
    want = {}
    for lid in {r[0] for r in rows if r[0] is not None}:
        cand = [r for r in rows if r[0] == lid]
        best = min(
            cand,
            key=lambda r: (r[1] is None, r[2] is None, -(len(r[1]) if r[1] else 0), r[1] or "", r[2] or ""),
        )
        want[str(lid)] = (best[1] if best[1] is not None else str(lid), best[2])
    assert got == want


series_rows = st.lists(
    st.tuples(st.sampled_from(["T1", "T2", None]), st.integers(2010, 2016), st.one_of(st.none(), st.integers(0, 40).map(float))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(series_rows)
def test_year_over_year_change_equals_brute_force(spark, rows):
    from chronicle.operators.aggregates import grouped_mean, previous_period_change, previous_row_change

    df = spark.createDataFrame(rows, "Topic string, YearStart int, DataValue double")
    yearly = grouped_mean(df, ["Topic", "YearStart"], mean_name="M")
    by_row = {(r.Topic, r.YearStart): r.PrevYearPrevalence for r in previous_row_change(yearly, ["Topic"], "YearStart", "M").collect()}
    by_year = {(r.Topic, r.YearStart): r.PrevYearPrevalence for r in previous_period_change(yearly, ["Topic"], "YearStart", "M").collect()}
    means = {(r.Topic, r.YearStart): r.M for r in yearly.collect()}
    for (topic, year), _ in means.items():
        years = sorted(y for (t, y) in means if t == topic)
        i = years.index(year)
        assert by_row[(topic, year)] == (means[(topic, years[i - 1])] if i > 0 else None)
        assert by_year[(topic, year)] == means.get((topic, year - 1))


keyed = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["x", "y"])), st.integers(0, 9)),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(keyed, keyed)
def test_fanout_left_join_equals_plain_left_join(spark, left_rows, right_rows):
    from chronicle.operators.joins import fanout_left_join
    from tests.compare import assert_same_rows

    left = spark.createDataFrame(left_rows, "a int, b string, l int")
    right = spark.createDataFrame(right_rows, "a int, b string, r int")
    got = fanout_left_join(left, right, ["a", "b"]).toPandas()
    want = left.join(right, ["a", "b"], "left").toPandas()
    assert_same_rows(got, want)
