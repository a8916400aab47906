"""Jobs that keep stored results current from deliveries of revisions instead of building them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronicle.functions import parse_measure, ratio_half_up, round_half_up
from chronicle.operators.aggregates import distinct_with_null_count, previous_row_change
from chronicle.plans.trends import YEAR_TOPIC, YEAR_TOPIC_STATE, fact_state_trends
from chronicle.schema import NATURAL_KEY, OBSERVATION_SCHEMA
from chronicle.sinks.keyed_store import KeyedStore
from chronicle.sinks.publish import publish_tables, read_published


def utc_month(c: str) -> F.Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")), "month")


# ------------------------------------------------------------- observation store
def observation_store(spark: SparkSession, folder: str, parts: int = 64) -> KeyedStore:
    """The store of whole observation rows by natural key."""
    return KeyedStore(spark, folder, OBSERVATION_SCHEMA, NATURAL_KEY, parts=parts)


def observation_store_upkeep(observations: DataFrame, updates: DataFrame, folder: str, parts: int = 64) -> DataFrame:
    """Store the released observations, apply each month's delivery in order, and report what each one did."""
    store = observation_store(observations.sparkSession, folder, parts)
    store.release(observations)
    dated = updates.withColumn("_month", utc_month("ingested_at"))
    for row in dated.select("_month").distinct().orderBy("_month").collect():  # one row a month
        store.apply(row._month.isoformat(), dated.where(F.col("_month") == F.lit(row._month)).drop("_month"))
    return store.deliveries().select(
        F.col("delivery").cast("date").alias("DeliveryMonth"),
        F.col("revisions").alias("Revisions"),
        F.col("keys_applied").alias("KeysApplied"),
        F.col("rows_before").alias("RowsBefore"),
        F.col("rows_after").alias("RowsAfter"),
    )


# ------------------------------------------------------------- trends
_TREND_SCHEMA = T.StructType([OBSERVATION_SCHEMA[c] for c in [*NATURAL_KEY, "Topic", "LocationAbbr", "DataValue"]])
_TOTALS = {
    "records": "bigint",
    "measured": "bigint",
    "total": "decimal(34,6)",  # of the values that six decimals hold
    "others": "bigint",  # values that they don't
    "others_total": "double",
    "revised": "bigint",  # rows that came from a revision
    "replaced": "bigint",  # released rows that a revision replaced or removed
}


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What rows add to the totals of their year, topic and state; with sign -1, what they take back."""
    value = F.col("_value")
    exact = value.try_cast("decimal(24,6)")
    fits = exact.cast("double") == value
    from_revision = F.col("_update_id").isNotNull()
    totals = {
        "records": F.count(F.lit(1)),
        "measured": F.count(value),
        "total": F.coalesce(F.sum(F.when(fits, exact)), F.lit(0)),
        "others": F.count_if(value.isNotNull() & ~F.coalesce(fits, F.lit(False))),
        "others_total": F.coalesce(F.sum(F.when(~F.coalesce(fits, F.lit(False)), value)), F.lit(0.0)),
        "revised": F.count_if(from_revision),
    }
    aggregates = [(total * sign).cast(_TOTALS[name]).alias(name) for name, total in totals.items()]
    replaced = (F.count_if(~from_revision) if sign < 0 else F.lit(0)).cast("bigint").alias("replaced")
    return rows.withColumn("_value", parse_measure("DataValue")).groupBy(*YEAR_TOPIC_STATE).agg(*aggregates, replaced)


def _trend_totals(before: DataFrame | None, went: DataFrame, came: DataFrame) -> DataFrame:
    """The totals after some rows went and others came; groups without rows stay, to remember their revisions."""
    change = _contributions(came, 1).unionByName(_contributions(went, -1))
    return _added_up(change if before is None else before.unionByName(change), YEAR_TOPIC_STATE)


def _added_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in _TOTALS.items()])


def _means(totals: DataFrame, mean_name: str, count_name: str) -> DataFrame:
    exact = ratio_half_up(F.col("total"), F.col("measured"), 2)
    rough = round_half_up(F.try_divide(F.col("total").cast("double") + F.col("others_total"), F.col("measured")), 2)
    return totals.where("records > 0").withColumn(mean_name, F.when(F.col("others") == 0, exact).otherwise(rough)).withColumn(count_name, F.col("measured"))


class TrendUpkeep:
    """The published state and national trends in ``<folder>/published``, and what it takes to correct them.

    Every group's totals are stored, so a revision only has to take back the rows that it replaces and add its own.
    To find those, the needed columns of all observations are stored; a delivery reads them, and only the rows with
    its keys get beyond the first join.
    """

    TABLES = ("fact_state_trends", "fact_national_trends")

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        self.spark, self.published = spark, f"{folder.rstrip('/')}/published"
        self.store = KeyedStore(spark, f"{folder.rstrip('/')}/observations", _TREND_SCHEMA, NATURAL_KEY, ["YearStart", "QuestionID"], parts, _trend_totals)

    def release(self, observations: DataFrame) -> None:
        """Build both tables from all observations and publish them."""
        self.store.release(observations)
        self._publish()

    def apply(self, delivery: str, updates: DataFrame) -> None:
        """Correct both tables by a delivery of revisions; the same one again changes nothing."""
        self.store.apply(delivery, updates)
        self._publish()  # also if the last run was stopped just before this

    def _national(self) -> DataFrame:
        return _added_up(self.store.summary(), YEAR_TOPIC)

    def _publish(self) -> None:
        yearly = _means(self.store.summary(), "YearlyAvgPrevalence", "RecordCount").select(*YEAR_TOPIC_STATE, "YearlyAvgPrevalence", "RecordCount")
        national = _means(self._national(), "NationalAvgPrevalence", "TotalRecords").select(*YEAR_TOPIC, "NationalAvgPrevalence", "TotalRecords")
        tables = {
            "fact_state_trends": fact_state_trends(yearly, yearly, distinct_with_null_count(yearly, "LocationAbbr", "ExpectedStateCount")),
            "fact_national_trends": previous_row_change(national, ["Topic"], "YearStart", "NationalAvgPrevalence").orderBy("Topic", "YearStart"),
        }
        publish_tables(tables, self.published)

    def report(self) -> DataFrame:
        """The rows of both published tables, and whether a revision touched their group."""
        change = ["PrevYearPrevalence", "YoY_Change", "YoY_ChangePercent"]
        state, national = (read_published(self.spark, self.published, name) for name in self.TABLES)
        touched = (F.col("revised") + F.col("replaced") > 0).alias("Revised")
        parts = []
        for level, table, totals, keys, mean, count in (
            ("state", state, self.store.summary(), YEAR_TOPIC_STATE, "YearlyAvgPrevalence", "RecordCount"),
            ("national", national, self._national(), YEAR_TOPIC, "NationalAvgPrevalence", "TotalRecords"),
        ):
            same = F.struct(*[F.col(f"t.{k}") for k in keys]) == F.struct(*[F.col(f"s.{k}") for k in keys])
            found = table.alias("t").join(totals.select(*keys, touched).alias("s"), same)
            own = {k: F.col(f"t.{k}") for k in keys} | {"LocationAbbr": F.col("t.LocationAbbr") if level == "state" else F.lit(None).cast("string")}
            status = F.col("QualityStatus") if level == "state" else F.lit(None).cast("string").alias("QualityStatus")
            parts.append(
                found.select(
                    F.lit(level).alias("Level"), *[own[k].alias(k) for k in YEAR_TOPIC_STATE], F.col(mean).alias("AvgPrevalence"), F.col(count).alias("Records"), *change, status, "Revised"
                )
            )
        return parts[0].unionByName(parts[1])


def trends_incremental_refresh(observations: DataFrame, updates: DataFrame, folder: str, parts: int = 64) -> DataFrame:
    """Publish the trends of the released observations, then correct them by all revisions."""
    upkeep = TrendUpkeep(observations.sparkSession, folder, parts)
    upkeep.release(observations)
    upkeep.apply("all revisions", updates)
    return upkeep.report()
