"""Exact quantiles without gathering a group in one task.

For each group, the p-quantile is the linear interpolation at position
``p * (n - 1)`` of the group's sorted values (repeats kept).  The plan:

1. count rows per (group, value) - a map-side-combined aggregate;
2. range-partition those counts by (group, value), so one group's values may
   span many partitions, and tag each row with its partition id;
3. sum the counts per (partition, group) - a small table - and turn them into
   each partition's starting rank within its group (a window over at most
   one row per partition);
4. rank rows inside each (partition, group) with a running sum - a window
   bounded by one range partition;
5. find, from the small offsets table, which partition holds each wanted
   rank, and pick that row there (an equi-join on partition and group plus a
   rank-range filter).

The tagged counts of step 2 are checkpointed, which also cuts the lineage.

Every window and join holds at most one range partition of one group, so a
group with a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions import null_safe_equal
from chronicle.session import ensure_checkpoint_dir


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str = "Values",
) -> DataFrame:
    """One row per group with at least one non-NULL value: its count and quantiles.

    Group keys compare NULL-equal.  ``names`` name the quantile columns, in
    the order of ``probs``.
    """
    group = list(group)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    # The partition id must mean the same range in every later use, so the
    # tagged counts are materialised once (a reliable checkpoint in the
    # shared folder; the counts are far smaller than the input).
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        counts.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], v.asc())
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )

    # Starting rank of each (partition, group) slice and the group's size.
    slices = ranged.groupBy("_pid", *group).agg(F.sum("_c").alias("_ps"))
    by_group = Window.partitionBy(*group)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {
            "_off": F.coalesce(F.sum("_ps").over(before), F.lit(0)),
            "_n": F.sum("_ps").over(by_group),
        }
    )

    # Ranks inside each slice: rows [_lo, _hi) of the group's sorted values.
    in_slice = Window.partitionBy("_pid", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        ranged.alias("r")
        .join(slices.select("_pid", *group, "_off").alias("s"), (F.col("r._pid") == F.col("s._pid")) & null_safe_equal("r", "s", group))
        .select(*[F.col(f"r.{g}").alias(g) for g in group], F.col("r._pid").alias("_pid"), F.col(f"r.{value}").alias(value), "r._c", "s._off")
        .withColumn("_hi", F.col("_off") + F.sum("_c").over(in_slice))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    )

    # Wanted 0-based ranks: floor and ceil of p * (n - 1) for every p.
    wanted = (
        slices.select(*group, "_n")
        .distinct()
        .select(
            *group,
            "_n",
            F.explode(F.array(*[F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("_w"),
        )
        .withColumn("_pos", F.col("_w.p") * (F.col("_n") - 1))
        .select(
            *group,
            "_n",
            F.col("_w.q").alias("_q"),
            "_pos",
            F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_k"),
        )
        .distinct()
    )
    # The slice holding each wanted rank (both sides small).
    located = (
        wanted.alias("w")
        .join(slices.alias("s"), null_safe_equal("w", "s", group) & (F.col("w._k") >= F.col("s._off")) & (F.col("w._k") < F.col("s._off") + F.col("s._ps")))
        .select(*[F.col(f"w.{g}").alias(g) for g in group], "w._n", "w._q", "w._pos", "w._k", "s._pid")
    )
    picked = (
        located.alias("l")
        .join(ranked.alias("r"), (F.col("l._pid") == F.col("r._pid")) & null_safe_equal("l", "r", group)
              & (F.col("l._k") >= F.col("r._lo")) & (F.col("l._k") < F.col("r._hi")))
        .select(*[F.col(f"l.{g}").alias(g) for g in group], "l._n", "l._q", "l._pos", "l._k", F.col(f"r.{value}").alias("_x"))
    )
    per_q = picked.groupBy(*group, "_n", "_q", "_pos").agg(
        F.min(F.struct("_k", "_x")).alias("_a"), F.max(F.struct("_k", "_x")).alias("_b")
    )
    frac = F.col("_pos") - F.col("_a._k")
    interp = F.when(F.col("_a._k") == F.col("_b._k"), F.col("_a._x")).otherwise(
        (F.lit(1.0) - frac) * F.col("_a._x") + frac * F.col("_b._x")
    )
    out = per_q.groupBy(*group, "_n").pivot("_q", list(range(len(probs)))).agg(F.first(interp))
    return out.select(
        *group,
        F.col("_n").cast("long").alias(count_name),
        *[F.col(f"`{i}`").cast("double").alias(name) for i, name in enumerate(names)],
    )
