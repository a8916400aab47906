"""Data-quality reports.  They label and count rows; they never drop input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronicle.functions import normalize_label, null_safe_equal, round_half_up
from chronicle.functions.columns import DECIMAL_TEXT
from chronicle.operators.joins import fanout_left_join


def missing_rate(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "DataValue",
    threshold_pct: float = 20.0,
) -> DataFrame:
    """Rows, rows without a value, their rounded percentage and a strict flag."""
    missing = F.count_if(F.col(value).isNull())
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("TotalRows"), missing.alias("MissingRows"))
        .withColumn(
            "MissingPct",
            round_half_up(F.col("MissingRows") / F.col("TotalRows") * 100, 2),
        )
        .withColumn("FlagMissingGt20Pct", F.col("MissingPct") > F.lit(threshold_pct))
    )


def flagged(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose flag is true (NULL flags excluded)."""
    return df.where(F.col(flag))


def coverage_status(
    yearly: DataFrame,
    expected: DataFrame,
    keys: Sequence[str] = ("YearStart", "Topic"),
    state_col: str = "LocationAbbr",
    count_col: str = "RecordCount",
    record_threshold: int = 1000,
) -> DataFrame:
    """Record volume, state coverage and a status per group of ``yearly`` rows.

    ``yearly`` has one row per (keys..., state) with a record count; states
    whose values are all NULL still count as present.  ``expected`` is a
    one-row frame holding ``ExpectedStateCount``; it is read as an
    uncorrelated scalar subquery, which Spark runs once.
    """
    expected_count = expected.select("ExpectedStateCount").scalar()
    total = F.sum(count_col).cast("long")
    states = F.count_distinct(state_col)
    return yearly.groupBy(*keys).agg(
        total.alias("TotalRecords"),
        states.alias("StateCount"),
        F.when(total < record_threshold, F.lit("LOW_RECORDS"))
        .when(states < expected_count, F.lit("MISSING_STATES"))
        .otherwise(F.lit("VALID"))
        .alias("QualityStatus"),
    )


def incomplete_groups(
    yearly: DataFrame,
    expected: DataFrame,
    keys: Sequence[str] = ("YearStart", "Topic"),
    state_col: str = "LocationAbbr",
) -> DataFrame:
    """Groups seen in fewer states than expected, labelled ``INCOMPLETE``."""
    expected_count = expected.select("ExpectedStateCount").scalar()
    return (
        yearly.groupBy(*keys)
        .agg(F.count_distinct(state_col).alias("StateCount"))
        .withColumn("ExpectedStateCount", expected_count)
        .where(F.col("StateCount") < F.col("ExpectedStateCount"))
        .withColumn("DataStatus", F.lit("INCOMPLETE"))
    )


def subgroup_reconciliation(
    subgroups: DataFrame,
    overall: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value: str = "DataValue",
    overall_value: str = "OverallValue",
    tolerance: float = 15.0,
) -> DataFrame:
    """Sum of subgroup values per (keys, category) against each overall value.

    Every subgroup sum is paired with every overall row of equal keys (NULL
    never equal); a sum without one keeps a single row with NULL overall
    columns.  The pairing fans out by the number of overall rows, so it is
    planned as an inner join streamed over the overall rows plus an anti join
    for the unmatched sums, never buffering one hot key's overall rows.
    """
    sums = subgroups.groupBy(*keys, category_col).agg(F.sum(value).alias("SumSubgroups"))
    paired = fanout_left_join(sums, overall.select(*keys, overall_value), keys)
    diff = round_half_up(F.col("SumSubgroups") - F.col(overall_value), 2)
    return paired.select(
        *keys,
        F.col(category_col),
        "SumSubgroups",
        overall_value,
        diff.alias("Diff"),
    ).withColumns(
        {
            "AbsDiff": F.abs(F.col("Diff")),
            "FlagLargeMismatch": F.abs(F.col("Diff")) > F.lit(tolerance),
        }
    )


# ---------------------------------------------------------------- validation

# Validation rules of the raw observation table, in reporting order.
VALIDATION_RULES: list[str] = [
    "year_missing",
    "year_order",
    "location_missing",
    "state_missing",
    "topic_missing",
    "value_unparseable",
    "limits_inverted",
]


def validation_conditions() -> dict[str, Column]:
    """Rule name -> boolean column that is true when a raw row breaks it."""
    text = F.col("DataValue")
    return {
        "year_missing": F.col("YearStart").isNull(),
        "year_order": F.coalesce(F.col("YearEnd") < F.col("YearStart"), F.lit(False)),
        "location_missing": F.col("LocationID").isNull(),
        "state_missing": F.col("LocationAbbr").isNull(),
        "topic_missing": F.col("Topic").isNull(),
        "value_unparseable": F.coalesce(
            text.isNotNull() & ~text.rlike(r"^\s*$") & ~text.rlike(DECIMAL_TEXT),
            F.lit(False),
        ),
        "limits_inverted": F.coalesce(
            F.col("LowConfidenceLimit") > F.col("HighConfidenceLimit"), F.lit(False)
        ),
    }


def validation_summary(raw: DataFrame) -> DataFrame:
    """One row per rule, all always present: failed and total row counts."""
    conds = validation_conditions()
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(conds[r]).alias(r) for r in VALIDATION_RULES],
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return counts.select(
        F.expr(f"stack({len(VALIDATION_RULES)}, {pairs}) AS (rule, failed_rows)"),
        "total_rows",
    ).select("rule", F.col("failed_rows").cast("long"), F.col("total_rows").cast("long"))


def with_reasons(raw: DataFrame, name: str = "reasons") -> DataFrame:
    """Adds the list of broken rule names, in rule order, to every raw row."""
    conds = validation_conditions()
    tags = F.array(*[F.when(conds[r], F.lit(r)) for r in VALIDATION_RULES])
    return raw.withColumn(name, F.array_compact(tags))


# ------------------------------------------------------------ key integrity


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128-bit fingerprint of a whole row: two 64-bit hashes over all columns and their NULL pattern.

    Spark's hashes skip NULL fields, so the NULL pattern is hashed too; two
    rows differing only in where their NULLs sit get different fingerprints.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.struct(
        F.xxhash64(mask, *columns).alias("a"),
        F.xxhash64(F.lit("row"), mask, *reversed(list(columns))).alias("b"),
    )


def duplicate_keys(raw: DataFrame, key: Sequence[str], value: Column) -> DataFrame:
    """Natural keys held by two or more rows, with distinct-row and -value counts.

    Key parts compare NULL-equal.  Each row is first narrowed to its key, a
    128-bit whole-row fingerprint and its value, so no full row is shuffled.
    Repeated keys are found with an aggregate over the key alone; only their
    rows (a small share) reach the exact distinct counts, which Spark plans
    as two-level aggregates, so a key's rows never gather in one task.
    """
    key = list(key)
    narrow = raw.select(*key, row_fingerprint(raw.columns).alias("_fp"), value.alias("_v"))
    repeated = narrow.groupBy(*key).agg(F.count(F.lit(1)).alias("Rows")).where(F.col("Rows") >= 2)
    rows = narrow.alias("r").join(repeated.alias("k"), null_safe_equal("r", "k", key), "left_semi")
    counts = rows.groupBy(*key).agg(
        F.count_distinct("_fp").alias("DistinctRows"),
        F.count_distinct("_v").alias("DistinctValues"),
    )
    return repeated.alias("k").join(counts.alias("c"), null_safe_equal("k", "c", key), "inner").select(
        *[F.col(f"k.{c}") for c in key], "Rows", "DistinctRows", "DistinctValues"
    )


def deduplicate_keys(raw: DataFrame, key: Sequence[str], value: Column) -> DataFrame:
    """One row per natural key: row count, one non-NULL value, conflict flag."""
    return raw.groupBy(*key).agg(
        F.min(value).alias("Value"),
        F.count(F.lit(1)).alias("Rows"),
        (F.min(value) != F.max(value)).alias("_differs"),
    ).select(
        *key,
        "Value",
        "Rows",
        F.coalesce(F.col("_differs"), F.lit(False)).alias("Conflict"),
    )


def name_conflicts(df: DataFrame, id_col: str = "LocationID", name_col: str = "LocationDesc") -> DataFrame:
    """Ids spelled two or more ways; the spellings are sorted and distinct.

    The distinct (id, name) pairs are reduced first, so only spellings (not
    raw rows) reach the per-id list.
    """
    pairs = df.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull()).select(id_col, name_col).distinct()
    return (
        pairs.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("DescCount"),
            F.sort_array(F.collect_list(name_col)).alias("Descriptions"),
        )
        .where(F.col("DescCount") >= 2)
    )


def share_of_rows(df: DataFrame, keys: Sequence[str], condition: Column, rows_name: str, hit_name: str, pct_name: str) -> DataFrame:
    """Rows per group, rows meeting ``condition`` and their rounded percentage."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(rows_name), F.count_if(condition).alias(hit_name))
        .withColumn(pct_name, round_half_up(F.col(hit_name) / F.col(rows_name) * 100, 2))
    )


def interval_check(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Confidence-limit sanity per group: counts of inverted and outside, mean width."""
    lo, hi = F.col("LowConfidenceLimit"), F.col("HighConfidenceLimit")
    both = lo.isNotNull() & hi.isNotNull()
    low, high = F.least(lo, hi), F.greatest(lo, hi)
    outside = both & value.isNotNull() & ((value < low) | (value > high))
    return df.groupBy(*keys).agg(
        F.count_if(both).alias("WithLimits"),
        F.count_if(both & (lo > hi)).alias("Inverted"),
        F.count_if(outside).alias("Outside"),
        F.avg(F.when(both, F.abs(hi - lo))).alias("MeanWidth"),
    )


def label_variants(df: DataFrame, category_col: str, group_col: str) -> DataFrame:
    """Normalised (category, group) labels with their raw spellings and rows."""
    raw_pairs = df.groupBy(category_col, group_col).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        raw_pairs.select(
            normalize_label(category_col).alias("StratificationCategory"),
            normalize_label(group_col).alias("Stratification"),
            "_rows",
        )
        .groupBy("StratificationCategory", "Stratification")
        .agg(F.count(F.lit(1)).alias("RawVariants"), F.sum("_rows").cast("long").alias("Rows"))
    )
