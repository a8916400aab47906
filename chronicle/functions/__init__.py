"""Column expressions shared by the operators (all JVM-side built-ins)."""

from chronicle.functions.columns import (
    col_of,
    exact_total,
    mean_half_up,
    normalize_label,
    null_safe_equal,
    null_safe_key_match,
    parse_measure,
    ratio_half_up,
    round_half_up,
    safe_ratio,
    strip_space,
)

__all__ = [
    "col_of",
    "exact_total",
    "mean_half_up",
    "normalize_label",
    "null_safe_equal",
    "null_safe_key_match",
    "parse_measure",
    "ratio_half_up",
    "round_half_up",
    "safe_ratio",
    "strip_space",
]
