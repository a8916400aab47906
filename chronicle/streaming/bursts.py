"""Bursts of revisions to one place, kept up while revisions stream in.

A burst is a series of revisions to one place in which no two neighbours are more than ``GAP`` apart.  Each
micro-batch joins the bursts that are still open, and writes three parts under its own batch id, so a batch
replayed after a failure replaces what it wrote before:

* ``late``: revisions that arrived more than ``LATEST`` after their publication, unchanged.  They count nowhere.
* ``closed``: bursts that no revision can reach any more, because it would be late.
* ``open``: what the next batch needs.  A revision is kept by its key only as long as it may be delivered again;
  older ones are summed up by burst.  So this part does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronicle.schema import NATURAL_KEY, UPDATE_SCHEMA
from chronicle.streaming.updates import revision_stream

_HOUR = 3600 * 1_000_000
#: Longest pause inside a burst, longest time from publication to arrival, and how far deliveries may be out of order.
GAP, LATEST, DISORDER = 72 * _HOUR, 7 * 24 * _HOUR, 24 * _HOUR

_SPAN = "LocationID bigint, First bigint, Last bigint, Revisions bigint"
_OPEN = f"{_SPAN}, Key struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in UPDATE_SCHEMA if f.name in NATURAL_KEY)}>"


def with_burst(spans: DataFrame) -> DataFrame:
    """The spans with the first and last time of their burst, in microseconds, as ``From`` and ``To``.

    All spans that start in the same stretch of ``GAP`` belong together, so only one row for each stretch is put in order.
    """
    slotted = spans.withColumn("_slot", F.floor(F.col("First") / GAP))
    slots = slotted.groupBy("LocationID", "_slot").agg(F.min("First").alias("First"), F.max("Last").alias("Last"))
    in_order = Window.partitionBy("LocationID").orderBy("_slot")
    reached = F.max("Last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.withColumn("_starts", F.coalesce(F.col("First") - reached > GAP, F.lit(True)).cast("int"))
    slots = slots.withColumn("_burst", F.sum("_starts").over(in_order))
    whole = Window.partitionBy("LocationID", "_burst")
    slots = slots.select(F.col("LocationID").alias("_place"), F.col("_slot").alias("_of"), F.min("First").over(whole).alias("From"), F.max("Last").over(whole).alias("To"))
    same = F.col("LocationID").eqNullSafe(F.col("_place")) & (F.col("_slot") == F.col("_of"))
    return slotted.join(slots, same).drop("_place", "_of", "_slot")


def _summed(spans: DataFrame) -> DataFrame:
    """One span for each burst."""
    return spans.groupBy("LocationID", "From", "To").agg(F.sum("Revisions").alias("Revisions")).select("LocationID", F.col("From").alias("First"), F.col("To").alias("Last"), "Revisions")


def _write(rows: DataFrame, output_dir: str, part: str, batch_id: int) -> None:
    dated = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{output_dir}/{part}")


def _open_spans(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame:
    kept = spark.read.schema(f"{_OPEN}, batch_id bigint").parquet(f"{output_dir}/open")
    return kept.where((F.col("batch_id") == batch_id) & F.col("First").isNotNull()).drop("batch_id")


def take_in(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Add one delivery to the bursts in ``output_dir``; the same one again changes nothing."""
    spark = batch.sparkSession
    published, ingested = F.unix_micros("published_at"), F.unix_micros("ingested_at")
    in_time = F.coalesce(ingested - published <= LATEST, F.lit(False))
    _write(batch.where(~in_time), output_dir, "late", batch_id)
    new = batch.where(in_time).select("LocationID", published.alias("First"), published.alias("Last"), F.lit(1).cast("long").alias("Revisions"), F.struct(*NATURAL_KEY).alias("Key"))
    if batch_id:
        new = new.unionByName(_open_spans(spark, output_dir, batch_id - 1))
    spans = with_burst(new.dropDuplicates(["LocationID", "First", "Key"])).persist()
    arrived = batch.agg(F.max(ingested).alias("t")).first().t
    # What is published before this can only arrive late from now on.
    settled = F.lit(arrived).cast("long") - LATEST - DISORDER
    ended = F.coalesce(F.col("To") + GAP < settled, F.lit(False))
    _write(_summed(spans.where(ended)), output_dir, "closed", batch_id)
    old = F.coalesce(F.col("Last") < settled, F.lit(False))
    going_on = spans.where(~ended)
    recent = going_on.where(~old).drop("From", "To")
    summed = going_on.where(old).groupBy("LocationID", "From").agg(F.max("Last").alias("Last"), F.sum("Revisions").alias("Revisions"))
    summed = summed.withColumnRenamed("From", "First")
    # A row without times stands for the batch itself, even if it leaves nothing open.
    mark = spark.range(1).select(F.lit(0).cast("long").alias("Revisions"))
    _write(recent.unionByName(summed, True).unionByName(mark, True), output_dir, "open", batch_id)
    spans.unpersist()


def start_revision_bursts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in all revisions that wait in the landing folder, then stop; the next start goes on from there."""
    writer = revision_stream(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, output_dir)).trigger(availableNow=True).start()


def revision_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All bursts so far, those that are still open too: place, first and last publication, and distinct revisions."""
    newest = spark.read.schema(f"{_OPEN}, batch_id bigint").parquet(f"{output_dir}/open").agg(F.max("batch_id").alias("id")).first().id
    closed = spark.read.schema(f"{_SPAN}, batch_id bigint").parquet(f"{output_dir}/closed").where(F.col("batch_id") <= newest).drop("batch_id")
    found = closed.unionByName(_summed(with_burst(_open_spans(spark, output_dir, newest))))
    return found.select("LocationID", F.timestamp_micros("First").alias("FirstPublished"), F.timestamp_micros("Last").alias("LastPublished"), "Revisions")


def late_revisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The revisions that arrived too late to count, as they were delivered."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{output_dir}/late").select(*UPDATE_SCHEMA.names)
