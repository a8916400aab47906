"""Pairing two observation sides on a place-year key, and statistics over the pairs.

The pairs are a full cross product per key (every condition row with every
risk row of the same key), so their number grows with the square of a key's
rows.  Only the published pair table needs the pairs themselves.  Support
counts, correlations, regressions and the join audit are computed from
per-(key, topic) moment summaries instead:

* each side is reduced to ``n``, mean, ``M2`` (sum of squared deviations),
  min and max per (key, topic), a map-side-combined aggregate;
* the summaries are joined on the key (at most a few topics per key, so no
  fan-out), which gives each key's pair count ``nr * nc`` and its exact pair
  moments: within a key the risk and condition deviations are independent,
  so the key's cross term is zero and its squared deviations are
  ``nc * M2r`` and ``nr * M2c``;
* keys are pooled per group with the parallel-variance formula, using the
  group means in a second pass, which keeps the sums centred and stable.

NULL keys never pair: equality needs all key parts non-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronicle.functions import round_half_up


def select_side(
    df: DataFrame,
    topics: Sequence[str],
    prefix: str,
    key: Sequence[str],
    terms: Sequence[str] = (),
    value: str = "DataValue",
    topic_col: str = "Topic",
    question_col: str = "Question",
) -> DataFrame:
    """Rows of ``topics`` (exact text) with a value, optionally whose lower-cased
    question contains one of ``terms``.  Emits the key, then ``<prefix>Topic``,
    ``<prefix>Question``, ``<prefix>Value``.  An empty ``terms`` list keeps every
    question; otherwise a NULL question never matches.
    """
    cond = F.col(topic_col).isin(list(topics)) & F.col(value).isNotNull()
    if terms:
        q = F.lower(F.col(question_col))
        match = None
        for t in terms:
            hit = q.contains(t.lower())
            match = hit if match is None else match | hit
        cond = cond & F.coalesce(match, F.lit(False))
    return df.where(cond).select(
        *key,
        F.col(topic_col).alias(f"{prefix}Topic"),
        F.col(question_col).alias(f"{prefix}Question"),
        F.col(value).alias(f"{prefix}Value"),
    )


def _not_null(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def side_moments(side: DataFrame, key: Sequence[str], topic: str, value: str, tag: str) -> DataFrame:
    """Per (key, topic): count, mean, M2, min and max of ``value`` (suffix ``tag``)."""
    v = F.col(value)
    return (
        side.where(_not_null(key))
        .groupBy(*key, topic)
        .agg(
            F.count(v).alias(f"n{tag}"),
            F.avg(v).alias(f"m{tag}"),
            (F.var_pop(v) * F.count(v)).alias(f"M2{tag}"),
            F.min(v).alias(f"lo{tag}"),
            F.max(v).alias(f"hi{tag}"),
        )
    )


def key_pair_moments(
    risk: DataFrame,
    condition: DataFrame,
    key: Sequence[str],
    risk_topic: str = "RiskTopic",
    risk_value: str = "RiskValue",
    condition_topic: str = "ConditionTopic",
    condition_value: str = "ConditionValue",
) -> DataFrame:
    """Per (key, risk topic, condition topic): pair count and pair moments."""
    r = side_moments(risk, key, risk_topic, risk_value, "x")
    c = side_moments(condition, key, condition_topic, condition_value, "y")
    j = r.join(c, list(key), "inner")
    return j.select(
        *key,
        risk_topic,
        condition_topic,
        (F.col("nx") * F.col("ny")).alias("pairs"),
        F.col("mx"),
        F.col("my"),
        (F.col("M2x") * F.col("ny")).alias("sxx_in"),
        (F.col("M2y") * F.col("nx")).alias("syy_in"),
        "lox",
        "hix",
        "loy",
        "hiy",
    )


def pair_support(moments: DataFrame, group: Sequence[str], name: str = "StatePairCount") -> DataFrame:
    """Pairs per group (e.g. state and topic pair), over all years."""
    return moments.groupBy(*group).agg(F.sum("pairs").cast("long").alias(name))


def pooled_pair_stats(moments: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pool key-level pair moments into N, means, Sxx, Syy, Sxy and ranges per group.

    Two aggregates: the first finds each group's pair-weighted means and
    within-key sums, the second adds the between-key deviations about those
    means.  The first result has one row per group and joins back by key.
    """
    group = list(group)
    w = F.col("pairs")
    first = moments.groupBy(*group).agg(
        F.sum(w).cast("long").alias("N"),
        (F.sum(w * F.col("mx")) / F.sum(w)).alias("mean_x"),
        (F.sum(w * F.col("my")) / F.sum(w)).alias("mean_y"),
        F.sum("sxx_in").alias("sxx_in"),
        F.sum("syy_in").alias("syy_in"),
        F.min("lox").alias("lox"),
        F.max("hix").alias("hix"),
        F.min("loy").alias("loy"),
        F.max("hiy").alias("hiy"),
    )
    dx = F.col("mx") - F.col("mean_x")
    dy = F.col("my") - F.col("mean_y")
    second = (
        moments.select(*group, "pairs", "mx", "my")
        .join(first.select(*group, "mean_x", "mean_y"), group, "inner")
        .groupBy(*group)
        .agg(
            F.sum(w * dx * dx).alias("sxx_between"),
            F.sum(w * dy * dy).alias("syy_between"),
            F.sum(w * dx * dy).alias("Sxy"),
        )
    )
    return first.join(second, group, "inner").select(
        *group,
        "N",
        "mean_x",
        "mean_y",
        (F.col("sxx_in") + F.col("sxx_between")).alias("Sxx"),
        (F.col("syy_in") + F.col("syy_between")).alias("Syy"),
        "Sxy",
        (F.col("lox") == F.col("hix")).alias("x_constant"),
        (F.col("loy") == F.col("hiy")).alias("y_constant"),
    )


def pearson(stats: DataFrame, digits: int | None = 4, name: str = "PearsonCorr") -> Column:
    """Sample correlation from pooled stats; NULL for fewer than 2 pairs or a constant side."""
    r = F.col("Sxy") / F.sqrt(F.col("Sxx") * F.col("Syy"))
    r = F.when(
        (F.col("N") >= 2) & ~F.col("x_constant") & ~F.col("y_constant") & (F.col("Sxx") > 0) & (F.col("Syy") > 0),
        F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)),
    )
    return (round_half_up(r, digits) if digits is not None else r).alias(name)


def least_squares(stats: DataFrame) -> list[Column]:
    """Slope, intercept and R^2 of y on x; all NULL when x is constant."""
    ok = (F.col("N") >= 2) & ~F.col("x_constant") & (F.col("Sxx") > 0)
    slope = F.when(ok, F.col("Sxy") / F.col("Sxx"))
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    r2 = F.when(
        ok,
        F.when(
            F.col("y_constant") | (F.col("Syy") <= 0),
            F.lit(None).cast("double"),
        ).otherwise(F.col("Sxy") * F.col("Sxy") / (F.col("Sxx") * F.col("Syy"))),
    )
    return [slope.alias("Slope"), intercept.alias("Intercept"), r2.alias("RSquared")]


# Rows of one key on either side that one task pairs with as many of the other side.
CHUNK_ROWS = 1400


def pair_grid(risk: DataFrame, condition: DataFrame, key: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each key on both sides, into how many chunks its risk and its condition rows are cut."""
    key = list(key)

    def chunks(side: DataFrame, name: str) -> DataFrame:
        n = F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int")
        return side.where(_not_null(key)).groupBy(*key).agg(n.alias(name))

    return chunks(risk, "_rn").join(chunks(condition, "_cn"), key, "inner")


def paired_rows(
    risk: DataFrame,
    condition: DataFrame,
    key: Sequence[str],
    risk_cols: Sequence[str],
    condition_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every condition row with every risk row of equal, non-NULL key.

    Each key's pairs form a grid of chunks: a row belongs to one chunk of its
    own side, by a hash of the row, and is copied once for each chunk of the
    other side.  So every pair meets in exactly one cell, a cell holds about
    ``chunk_rows`` squared pairs however frequent its key is, and a repeated
    task deals the rows out as before.
    """
    key = list(key)
    grid = pair_grid(risk, condition, key, chunk_rows)

    def dealt(side: DataFrame, own: str, own_n: str, other: str, other_n: str) -> DataFrame:
        chunk = F.pmod(F.xxhash64(*side.columns), F.col(own_n)).cast("int")
        return (
            side.where(_not_null(key))
            .join(grid, key, "inner")
            .select(*side.columns, chunk.alias(own), F.explode(F.sequence(F.lit(0), F.col(other_n) - 1)).alias(other))
        )

    return (
        dealt(condition, "_c", "_cn", "_r", "_rn")
        .join(dealt(risk, "_r", "_rn", "_c", "_cn"), [*key, "_r", "_c"], "inner")
        .select(*key, *risk_cols, *condition_cols)
    )
