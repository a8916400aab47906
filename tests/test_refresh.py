"""Publishing runs on revised observations, and the star schema with keys."""

from pyspark.sql import functions as F

from chronicle.operators.spatial import pairs_within
from chronicle.plans import runs


def test_keyed_star_holds_the_facts(spark, odd_dir):
    star = runs.keyed_star_schema(spark, odd_dir).persist()
    facts = runs.fact_chronic_disease(spark, odd_dir).withColumn("LocationID", F.col("LocationID").cast("string"))
    plain = star.select(*facts.columns)
    assert plain.exceptAll(facts).isEmpty() and facts.exceptAll(plain).isEmpty()
    for key, texts in (("TopicKey", ["Topic", "Question"]), ("StratificationKey", ["StratificationCategory", "Stratification"])):
        n = star.select(key, *texts).distinct().count()
        assert n == star.select(key).distinct().count() == star.select(*texts).distinct().count()
        assert star.where(F.col(key).isNull()).isEmpty()


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    places = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 0.0, 177.0)]
    found = pairs_within(spark.createDataFrame(places, "id long, lat double, lon double"), "id", "lat", "lon", 150.0)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (3, 4), (4, 3), (4, 4), (5, 5)]
