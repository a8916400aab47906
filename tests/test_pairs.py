"""Risk and condition rows are paired only where their topics have enough pairs in the state."""

from chronicle.plans import risk

OBS = "YearStart int, LocationID long, LocationAbbr string, Topic string, Question string, DataValue double"


def test_only_pairs_that_stay_are_made(spark):
    activity, nutrition = "Physical Activity", "Nutrition, Physical Activity, and Weight Status"
    risks = [(2020, 1, "AA", activity, "inactive", float(i)) for i in range(3)] + [(2020, 1, "AA", nutrition, "inactive", 9.0)]
    conditions = [(2020, 1, "AA", "Diabetes", "q", float(i)) for i in range(4)] + [(2020, 1, "AA", "Obesity", "q", 1.0)]
    pairs = risk.fact_risk_condition_pairs(spark.createDataFrame(risks + conditions, OBS), min_pairs=4)
    counts = {(r.RiskTopic, r.ConditionTopic, r.StatePairCount): r["count"] for r in pairs.groupBy("RiskTopic", "ConditionTopic", "StatePairCount").count().collect()}
    assert counts == {(activity, "Diabetes", 12): 12, (nutrition, "Diabetes", 4): 4}
    # Nothing is looked up or sorted out once the pairs are made: the last step is a join with plain columns.
    steps = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert steps[0].startswith("Project") and "element_at" not in steps[0] and steps[1].startswith("+- Join"), steps[:2]
