"""What was known when, and what a revised release changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions import null_safe_equal, parse_measure
from chronicle.operators.revisions import normalized_change
from chronicle.plans.upkeep import utc_month
from chronicle.schema import NATURAL_KEY


def values_known_at_month_end(updates: DataFrame) -> DataFrame:
    """The value of every revised observation as it was known at the end of each month since its first revision arrived.

    Only the best revision of each month of arrival takes part.  The best one so far holds until the next month in
    which any arrived, so versions and months are never paired up.
    """
    best = F.max(F.struct("published_at", "update_id", normalized_change().alias("change"), parse_measure("DataValue").alias("value")))
    dated = updates.withColumn("_month", utc_month("ingested_at"))
    arrived = dated.groupBy(*NATURAL_KEY, "_month").agg(best.alias("_best"))
    in_turn = Window.partitionBy(*NATURAL_KEY).orderBy("_month")
    last = dated.agg(F.max("_month")).scalar()
    known = arrived.select(
        *NATURAL_KEY,
        "_month",
        F.max("_best").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_known"),
        F.coalesce(F.add_months(F.lead("_month").over(in_turn), -1), last).alias("_until"),
    )
    months = F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    deleted = F.col("_known.change") == "delete"
    return known.select(*NATURAL_KEY, "_known", months).select(
        *NATURAL_KEY,
        F.last_day("_month").alias("MonthEnd"),
        F.col("_known.change").alias("Change"),
        F.when(~deleted, F.col("_known.value")).alias("Value"),
        F.col("_known.published_at").alias("PublishedAt"),
    )


def release_comparison(base: DataFrame, revised: DataFrame) -> DataFrame:
    """Natural keys whose rows differ between two releases: added, removed or changed, and in which columns.

    Rows are compared over all columns, repeats included.  Equal rows are counted first, so a key that repeats
    one row many times is one row from then on.
    """
    columns = base.columns
    sides = base.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(revised.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    distinct = sides.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    texts = F.array_sort(F.collect_set(F.when(F.col("_old") > 0, F.col("DataValue"))))
    keys = (
        distinct.groupBy(*NATURAL_KEY)
        .agg(
            F.sum("_old").alias("BaseRows"),
            F.sum("_new").alias("RevisedRows"),
            F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
            texts.alias("OldValues"),
            F.max(F.when(F.col("_new") > 0, F.col("DataValue"))).alias("NewValue"),
        )
        .where("_differs")
    )
    kind = F.when(F.col("BaseRows") == 0, "added").when(F.col("RevisedRows") == 0, "removed").otherwise("changed")
    keys = keys.withColumn("Change", kind)

    # For changed keys, the values of each column on either side.
    same = null_safe_equal("d", "k", NATURAL_KEY)
    changed = distinct.alias("d").join(keys.where("Change = 'changed'").select(*NATURAL_KEY).alias("k"), same, "left_semi")
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns if c not in NATURAL_KEY]))
    values = changed.select(*NATURAL_KEY, "_old", "_new", fields.alias("_field")).groupBy(*NATURAL_KEY, "_field").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    one_sided = values.where("(_old > 0) <> (_new > 0)").groupBy(*NATURAL_KEY).agg(F.array_sort(F.collect_set("_field.column")).alias("_columns"))
    found = keys.alias("k").join(one_sided.alias("c"), null_safe_equal("k", "c", NATURAL_KEY), "left")
    return found.select(
        *[F.col(f"k.{c}") for c in NATURAL_KEY],
        "Change",
        "BaseRows",
        "RevisedRows",
        F.when(F.col("Change") == "changed", F.coalesce("_columns", F.array().cast("array<string>"))).alias("ChangedColumns"),
        "OldValues",
        "NewValue",
    )
