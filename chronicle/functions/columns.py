"""Column-level helpers.

All of them build Catalyst expressions from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A measure is a plain decimal number, optionally signed, with an optional
# exponent and surrounding white space.  Spark's own cast would also accept
# "NaN", "Infinity" and Java suffixes such as "1.5d"; the source never means
# those as numbers, so they are rejected before the cast.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c: str | Column) -> Column:
    """Text measure -> double; suppressed, blank, comma-grouped or other text -> NULL, and so are numbers too large for a double.

    Works the same with ANSI mode on or off because the cast is a ``try_cast``
    behind a pattern guard.
    """
    c = col_of(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half up on the decimal text of the double (Spark's ``round``)."""
    return F.round(col_of(c), digits)


def exact_total(value: str | Column) -> Column:
    """Aggregate: the exact sum of a double column's decimal values; NULL if one has over six decimals or 18 digits before them."""
    value = col_of(value)
    decimal = value.try_cast("decimal(24,6)")
    return F.when(F.bool_and(F.coalesce(decimal.cast("double") == value, value.isNull())), F.sum(decimal))


def ratio_half_up(total: Column, n: Column, digits: int) -> Column:
    """total / n rounded half up without an inexact step; total is a decimal, the result a double, NULL for n = 0."""
    scale = 10**digits
    n = n.cast("decimal(18,0)")
    units = F.call_function("div", F.abs(total) * (2 * scale) + n, F.nullif(n * 2, F.lit(0).cast("decimal(18,0)")))
    return F.when(total < 0, -units).otherwise(units).cast("double") / scale


def mean_half_up(value: str | Column, digits: int) -> Column:
    """Aggregate: the mean of the decimal values, rounded half up.

    Doubles added up fall short of many exact ties, so the sum is a decimal one.  Only a group with values
    that no decimal of six places holds uses the double mean.
    """
    exact = ratio_half_up(exact_total(value), F.count(col_of(value)), digits)
    return F.coalesce(exact, round_half_up(F.avg(col_of(value)), digits))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or 0 (no error in ANSI mode)."""
    return F.try_divide(col_of(num), col_of(den))


def normalize_label(c: str | Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word.

    ``initcap`` splits on spaces only, so ``Race/ethnicity`` and
    ``White, Non-hispanic`` come out as the source's dashboards expect.
    """
    return F.initcap(F.trim(col_of(c)))


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition where every key part compares equal, NULL equal to NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def null_safe_equal(left_alias: str, right_alias: str, keys: Sequence[str]) -> Column:
    """Join condition on aliased frames: every key part equal, NULL equal to NULL."""
    cond = None
    for k in keys:
        term = F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}"))
        cond = term if cond is None else cond & term
    return cond
