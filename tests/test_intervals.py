"""Places are compared by their intervals with their rows moved twice: to find them, and to put them in groups."""

from chronicle.plans.intervals import places_clearly_apart

KEY = "2020 AS YearStart, 2020 AS YearEnd, 'Q' AS QuestionID, CAST(NULL AS STRING) AS DataValueTypeID, 'C' AS StratificationCategoryID1, 'S' AS StratificationID1"


def test_limits_are_counted_where_the_places_of_a_group_lie(spark, capsys):
    rows = [(1, 1.0, 2.0), (2, 2.0, 3.0), (3, 5.0, 4.0), (3, 4.5, 6.0), (4, 9.0, None), (5, 0.0, 0.5), (9, 7.0, 8.0)]
    observations = spark.createDataFrame(rows, "LocationID long, LowConfidenceLimit double, HighConfidenceLimit double").selectExpr("*", *KEY.split(", "))
    locations = spark.createDataFrame([(1, "state"), (2, "state"), (3, "state"), (4, "state"), (5, "county")], "LocationID long, LocationType string")
    apart = places_clearly_apart(observations, locations)
    apart.explain()
    found = {r.LocationID: (r.Low, r.High, r.Peers, r.Above, r.Below) for r in apart.collect()}
    assert found == {1: (1.0, 2.0, 2, 1, 0), 2: (2.0, 3.0, 2, 1, 0), 3: (4.0, 6.0, 2, 0, 2), 5: (0.0, 0.5, 0, 0, 0)}
    # Two more than that, for the lookup of places.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 4
