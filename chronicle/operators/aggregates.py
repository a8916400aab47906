"""Grouped means, period-over-period change, pivots and multi-level rollups.

Every operator here is a declarative ``groupBy``/window plan, so Spark runs a
partial (map-side) aggregate before each shuffle: a hot group costs one row
per map task on the wire, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions import exact_total, mean_half_up, ratio_half_up, round_half_up, safe_ratio


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "DataValue",
    mean_name: str = "AvgPrevalence",
    count_name: str | None = None,
    digits: int = 2,
) -> DataFrame:
    """Mean of non-NULL ``value`` per group, rounded half up; NULL keys form groups.

    ``count_name`` adds the number of non-NULL values.  An all-NULL group has
    a NULL mean and a count of 0.
    """
    aggs = [mean_half_up(value, digits).alias(mean_name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def previous_row_change(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    prev_name: str = "PrevYearPrevalence",
    change_name: str = "YoY_Change",
    pct_name: str = "YoY_ChangePercent",
    digits: int = 2,
) -> DataFrame:
    """Change against the previous *row* of the series (gaps are not skipped).

    The series is ordered by ``order_col`` ascending with NULL first.  The
    percentage divides by the signed previous value and is NULL when that
    value is NULL or 0.  Meant for already aggregated series (one row per
    period), so each window partition is one short series.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).asc_nulls_first())
    prev = F.lag(value_col, 1).over(w)
    return _with_change(df.withColumn(prev_name, prev), value_col, prev_name, change_name, pct_name, digits)


def previous_period_change(
    df: DataFrame,
    partition_cols: Sequence[str],
    period_col: str,
    value_col: str,
    prev_name: str = "PrevYearPrevalence",
    change_name: str = "YoY_Change",
    pct_name: str = "YoY_ChangePercent",
    digits: int = 2,
) -> DataFrame:
    """Change against the immediately preceding period (``period - 1``) only.

    A range frame of exactly one period back finds the predecessor, so a gap
    gives a NULL change without a self-join.
    """
    w = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.col(period_col))
        .rangeBetween(-1, -1)
    )
    prev = F.when(F.col(period_col).isNotNull(), F.max(value_col).over(w))
    return _with_change(df.withColumn(prev_name, prev), value_col, prev_name, change_name, pct_name, digits)


def _with_change(
    df: DataFrame, value_col: str, prev_name: str, change_name: str, pct_name: str, digits: int
) -> DataFrame:
    v = F.col(value_col)
    prev = F.col(prev_name)
    pct = F.when(prev != 0, safe_ratio(v - prev, prev) * 100)
    return df.withColumns(
        {
            change_name: round_half_up(v - prev, digits),
            pct_name: round_half_up(pct, digits),
        }
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: str = "DataValue",
    values: Sequence[str] | None = None,
    digits: int = 2,
) -> DataFrame:
    """One column of rounded means per ``pivot_col`` value.

    Give ``values`` to fix the columns and skip the discovery job; otherwise
    Spark finds them (bounded by ``spark.sql.pivotMaxValues``) and sorts them.
    """
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(pivot_col, list(values)) if values is not None else grouped.pivot(pivot_col)
    return pivoted.agg(mean_half_up(value, digits))


def level_means(
    df: DataFrame,
    levels: dict[str, Sequence[str]],
    all_keys: Sequence[str],
    value: str = "DataValue",
    records_name: str = "Records",
    mean_name: str = "MeanValue",
    level_name: str = "Level",
    digits: int = 2,
) -> DataFrame:
    """Means and counts at several grouping levels from one aggregate of the raw rows.

    ``levels`` maps a label to the keys grouped at that level; keys not
    grouped at a level are NULL and the label tells them from NULL keys.  A
    level without keys is one row, also for an empty input.
    """
    fine = df.groupBy(*all_keys).agg(F.count(value).alias("_n"), exact_total(value).alias("_exact"), F.sum(value).alias("_sum"))
    n = F.coalesce(F.sum("_n"), F.lit(0))
    exact = F.when(F.bool_and(F.col("_exact").isNotNull() | (F.col("_n") == 0)), F.sum("_exact"))
    mean = F.coalesce(ratio_half_up(exact, n, digits), round_half_up(F.try_divide(F.sum("_sum"), n), digits))
    out = None
    for name, keys in levels.items():
        level = fine.groupBy(*keys).agg(n.cast("long").alias(records_name), mean.alias(mean_name))
        columns = [F.col(k) if k in keys else F.lit(None).cast(df.schema[k].dataType).alias(k) for k in all_keys]
        level = level.select(*columns, records_name, mean_name, F.lit(name).alias(level_name))
        out = level if out is None else out.unionByName(level)
    return out


def distinct_with_null_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: distinct values of ``column``, NULL counted as one more value.

    Grouping keeps NULL as a group, so counting the groups counts it; both
    steps aggregate map-side first.
    """
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))
