"""Operators over yearly series (one row per series and year).

Inputs are aggregated series, so each window partition holds one series'
years (or one year's series), never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions import exact_total, null_safe_equal, ratio_half_up, round_half_up


def rank_within(
    df: DataFrame, group: Sequence[str], value: str, name: str = "Rank"
) -> DataFrame:
    """Rank = 1 + number of rows of the group with a strictly larger value."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w))


def previous_period_value(
    df: DataFrame, series: Sequence[str], period: str, value: str, name: str
) -> DataFrame:
    """The series' value at ``period - 1`` (NULL if absent)."""
    w = Window.partitionBy(*series).orderBy(F.col(period)).rangeBetween(-1, -1)
    return df.withColumn(name, F.when(F.col(period).isNotNull(), F.max(value).over(w)))


def increase_runs(
    df: DataFrame, series: Sequence[str], period: str, value: str, min_increases: int = 3
) -> DataFrame:
    """Maximal runs of consecutive-period increases with at least ``min_increases``.

    An increase at period y needs a value at y - 1 and a strictly larger
    value at y.  Runs are islands of consecutive increase periods, found by
    the period minus the row number among increase rows.
    """
    prev = previous_period_value(df, series, period, value, "_prev")
    inc = prev.where(F.col("_prev").isNotNull() & (F.col(value) > F.col("_prev")))
    w = Window.partitionBy(*series).orderBy(period)
    islands = inc.withColumn("_island", F.col(period) - F.row_number().over(w))
    return (
        islands.groupBy(*series, "_island")
        .agg(F.min(period).alias("_y1"), F.max(period).alias("_y2"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_increases)
        .select(
            *series,
            (F.col("_y1") - 1).cast("int").alias("StartYear"),
            F.col("_y2").cast("int").alias("EndYear"),
            F.col("_n").cast("int").alias("Increases"),
        )
    )


def missing_periods(df: DataFrame, series: Sequence[str], period: str, name: str = "MissingYear") -> DataFrame:
    """Periods strictly between a series' first and last observed period that are absent.

    Series keys compare NULL-equal.  The candidate periods are generated from
    each series' span, then observed (series, period) pairs are removed by a
    NULL-safe anti join.
    """
    series = list(series)
    seen = df.where(F.col(period).isNotNull()).select(*series, period).distinct()
    spans = seen.groupBy(*series).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    candidates = spans.where(F.col("_hi") - F.col("_lo") >= 2).select(
        *series, F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias(name)
    )
    s = seen.withColumnRenamed(period, name).alias("s")
    c = candidates.alias("c")
    return c.join(s, null_safe_equal("c", "s", [*series, name]), "left_anti").select(
        *[F.col(f"c.{k}") for k in series], F.col(f"c.{name}").cast("int")
    )


def trailing_window_mean(
    df: DataFrame,
    series: Sequence[str],
    period: str,
    value: str,
    periods: int,
    mean_name: str,
    count_name: str,
    digits: int = 2,
) -> DataFrame:
    """Mean and count of raw values over the trailing ``periods`` (inclusive range).

    Raw values are first summed per (series, period), so the range window
    runs over one row per observed period; the pooled mean equals the mean
    of the raw values in the window.
    """
    per = (
        df.where(F.col(period).isNotNull())
        .groupBy(*series, period)
        .agg(F.sum(value).alias("_s"), exact_total(value).alias("_e"), F.count(value).alias("_n"))
    )
    w = Window.partitionBy(*series).orderBy(period).rangeBetween(-(periods - 1), 0)
    s = F.sum("_s").over(w)
    n = F.sum("_n").over(w)
    exact = F.when(F.min(F.col("_e").isNotNull() | (F.col("_n") == 0)).over(w), F.sum("_e").over(w))
    return per.select(
        period,
        *series,
        F.coalesce(ratio_half_up(exact, n, digits), round_half_up(F.when(n > 0, s / n), digits)).alias(mean_name),
        n.cast("long").alias(count_name),
    )


def linear_trend(
    df: DataFrame, series: Sequence[str], period: str, value: str, min_points: int = 3
) -> DataFrame:
    """Least-squares line of value on period per series, projected one period ahead."""
    fit = (
        df.groupBy(*series)
        .agg(
            F.count(F.lit(1)).alias("Years"),
            F.regr_slope(F.col(value), F.col(period).cast("double")).alias("Slope"),
            F.regr_intercept(F.col(value), F.col(period).cast("double")).alias("Intercept"),
            (F.max(period) + 1).cast("int").alias("ForecastYear"),
        )
        .where(F.col("Years") >= min_points)
    )
    return fit.withColumn("Forecast", F.col("Intercept") + F.col("Slope") * F.col("ForecastYear"))


def turning_points(df: DataFrame, series: Sequence[str], period: str, value: str, min_points: int = 7) -> DataFrame:
    """The bend of the best line with one bend through each series, by least squares.

    Every observed period but the first and the last is tried as the bend; of equally good ones the earliest
    wins.  Returns the series, ``Years`` (its periods), ``TurnYear``, and the slope on either side.  ``df``
    holds one row per series and period, without NULLs.
    """
    whole = Window.partitionBy(*series)
    points = df.select(*series, F.col(period).alias("_x"), F.col(value).alias("_y"))
    points = points.withColumns({"_all": F.sort_array(F.collect_list("_x").over(whole))}).where(F.size("_all") >= min_points)
    tried = points.withColumn("_bend", F.explode(F.expr("slice(_all, 2, size(_all) - 2)")))
    x, y = F.col("_x").cast("double"), F.col("_y")
    past = F.greatest(F.col("_x") - F.col("_bend"), F.lit(0)).cast("double")  # periods since the bend
    fits = tried.groupBy(*series, "_bend").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_mean"), F.var_pop(y).alias("_yy"), F.var_pop(x).alias("_xx"), F.var_pop(past).alias("_pp"),
        F.covar_pop(x, past).alias("_xp"), F.covar_pop(x, y).alias("_xy"), F.covar_pop(past, y).alias("_py"),
    )
    fits = fits.withColumn("_det", F.expr("_xx * _pp - _xp * _xp"))
    fits = fits.withColumns({"_before": F.expr("(_xy * _pp - _py * _xp) / _det"), "_more": F.expr("(_py * _xx - _xy * _xp) / _det")})
    # Errors as a share of the series' own spread, so that equally good bends tie in spite of rounding.
    error = F.expr("CASE WHEN _yy > 1e-18 * _mean * _mean THEN round((_yy - _before * _xy - _more * _py) / _yy, 9) ELSE 0 END")
    best = fits.groupBy(*series).agg(F.min(F.struct(error.alias("error"), F.col("_bend"), F.col("_n"), F.col("_before"), F.col("_more"))).alias("_best"))
    return best.select(
        *series,
        F.col("_best._n").alias("Years"),
        F.col("_best._bend").cast("int").alias("TurnYear"),
        F.col("_best._before").alias("SlopeBefore"),
        (F.col("_best._before") + F.col("_best._more")).alias("SlopeAfter"),
    )
