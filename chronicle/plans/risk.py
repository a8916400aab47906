"""Risk-factor and condition tables.

Risk rows are physical-inactivity observations; condition rows are chronic
conditions.  They pair on the place-year key (LocationID, LocationAbbr,
YearStart), all three equal and non-NULL, as a full cross product per key.
Only ``risk_condition_join`` and ``fact_risk_condition_pairs`` materialise
pairs; the support filter, correlations, regressions and audit are computed
from per-key moment summaries (see :mod:`chronicle.operators.association`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.operators.association import (
    key_pair_moments,
    least_squares,
    pair_support,
    paired_rows,
    pearson,
    pooled_pair_stats,
    select_side,
)

# Condition topics (exact, case-sensitive text).
CONDITION_TOPICS = ["Diabetes", "Cardiovascular Disease", "Heart disease", "Obesity"]
# Risk topics (exact, case-sensitive text).
RISK_TOPICS = ["Nutrition, Physical Activity, and Weight Status", "Physical Activity"]
# A risk question must contain one of these terms, ignoring case.
RISK_QUESTION_TERMS = ["physical inactivity", "inactive"]

PAIR_KEY = ["LocationID", "LocationAbbr", "YearStart"]
TOPIC_PAIR = ["RiskTopic", "ConditionTopic"]
SUPPORT_GROUP = ["LocationAbbr", "RiskTopic", "ConditionTopic"]
MIN_PAIRS_PER_STATE = 30

RISK_COLS = ["RiskTopic", "RiskQuestion", "RiskValue"]
CONDITION_COLS = ["ConditionTopic", "ConditionQuestion", "ConditionValue"]


def risk_rows(obs: DataFrame) -> DataFrame:
    return select_side(obs, RISK_TOPICS, "Risk", PAIR_KEY, RISK_QUESTION_TERMS)


def condition_rows(obs: DataFrame) -> DataFrame:
    return select_side(obs, CONDITION_TOPICS, "Condition", PAIR_KEY)


def risk_condition_join(obs: DataFrame) -> DataFrame:
    """Every condition row paired with every risk row of the same key."""
    return paired_rows(risk_rows(obs), condition_rows(obs), PAIR_KEY, RISK_COLS, CONDITION_COLS)


def pair_moments(obs: DataFrame) -> DataFrame:
    return key_pair_moments(risk_rows(obs), condition_rows(obs), PAIR_KEY)


def kept_groups(moments: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE) -> DataFrame:
    """(state, risk topic, condition topic) groups with at least ``min_pairs`` pairs."""
    return pair_support(moments, SUPPORT_GROUP).where(F.col("StatePairCount") >= min_pairs)


def kept_moments(
    obs: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE, moments: DataFrame | None = None
) -> DataFrame:
    m = moments if moments is not None else pair_moments(obs)
    return m.join(kept_groups(m, min_pairs), SUPPORT_GROUP, "inner")


def fact_risk_condition_pairs(
    obs: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE, moments: DataFrame | None = None
) -> DataFrame:
    """Pairs of groups with enough support, each with its group's pair count.

    The support of every (state, risk topic, condition topic) group comes
    from the per-key summaries, with no pair built.  Each condition row is
    taken once for each risk topic that its state and topic have support
    with, so only pairs that stay are made, and none is looked at again.
    """
    support = kept_groups(moments if moments is not None else pair_moments(obs), min_pairs)
    supported = condition_rows(obs).join(F.broadcast(support), ["LocationAbbr", "ConditionTopic"], "inner")  # a few rows a state
    pairs = paired_rows(risk_rows(obs), supported, [*PAIR_KEY, "RiskTopic"], RISK_COLS[1:], [*CONDITION_COLS, "StatePairCount"])
    return pairs.select(*PAIR_KEY, *RISK_COLS, *CONDITION_COLS, "StatePairCount")


def risk_condition_correlation(
    obs: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE, moments: DataFrame | None = None
) -> DataFrame:
    """Pooled Pearson r per topic pair over kept pairs; largest N first."""
    stats = pooled_pair_stats(kept_moments(obs, min_pairs, moments), TOPIC_PAIR)
    return stats.select(*TOPIC_PAIR, "N", pearson(stats)).orderBy(F.desc("N"))


def state_risk_condition_corr(obs: DataFrame) -> DataFrame:
    """Pearson r per (state, risk topic, condition topic) over all pairs."""
    stats = pooled_pair_stats(pair_moments(obs), SUPPORT_GROUP)
    return stats.select(*SUPPORT_GROUP, "N", pearson(stats))


def risk_condition_regression(obs: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE) -> DataFrame:
    """Least-squares condition value on risk value per topic pair, over kept pairs."""
    stats = pooled_pair_stats(kept_moments(obs, min_pairs), TOPIC_PAIR)
    return stats.select(*TOPIC_PAIR, "N", *least_squares(stats))


def quality_risk_join_report(
    obs: DataFrame, min_pairs: int = MIN_PAIRS_PER_STATE, moments: DataFrame | None = None
) -> DataFrame:
    """Keys and rows of each side and of the kept pairs (six metrics).

    Each side is one aggregate row (rows and distinct key tuples, tuples
    holding NULL counted); the kept pairs are counted from the summaries.
    The three rows are unpivoted into (Metric, Value).
    """
    key = F.struct(*PAIR_KEY)

    def side(df: DataFrame, name: str, rows: F.Column) -> DataFrame:
        return df.agg(rows.alias("rows"), F.count_distinct(key).alias("keys")).select(
            F.lit(name).alias("side"), F.col("keys").cast("long"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
        )

    sides = (
        side(risk_rows(obs), "risk", F.count(F.lit(1)))
        .unionByName(side(condition_rows(obs), "condition", F.count(F.lit(1))))
        .unionByName(side(kept_moments(obs, min_pairs, moments), "joined", F.sum("pairs")))
    )
    metrics = sides.select(
        F.inline(
            F.array(
                F.struct(F.concat(F.col("side"), F.lit("_keys")).alias("Metric"), F.col("keys").alias("Value")),
                F.struct(F.concat(F.col("side"), F.lit("_rows")).alias("Metric"), F.col("rows").alias("Value")),
            )
        )
    )
    return metrics


def risk_key_coverage(obs: DataFrame) -> DataFrame:
    """Distinct condition keys (NULL parts included) with a 0/1 risk marker."""
    cond_keys = condition_rows(obs).select(*PAIR_KEY).distinct()
    risk_keys = risk_rows(obs).select(*PAIR_KEY).distinct().withColumn("_hit", F.lit(1))
    return cond_keys.join(risk_keys, PAIR_KEY, "left").select(
        *PAIR_KEY, F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("HasRisk")
    )


def tables(obs: DataFrame, share: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The risk job's published tables by name.

    ``share`` (e.g. a persist) is applied to the per-key pair summaries,
    which all three tables reuse.
    """
    share = share or (lambda df: df)
    moments = share(pair_moments(obs))
    return {
        "fact_risk_condition_pairs": fact_risk_condition_pairs(obs, moments=moments),
        "risk_condition_correlation": risk_condition_correlation(obs, moments=moments),
        "quality_risk_join_report": quality_risk_join_report(obs, moments=moments),
    }
