"""Reusable column expressions."""

from opinara.functions.columns import (
    exact_mean,
    is_blank_spaces,
    is_null_like,
    is_true,
    mean_from_parts,
    null_if_null_like,
    percent,
    ratio,
    strip_ws,
    wall_clock,
)

__all__ = [
    "exact_mean",
    "is_blank_spaces",
    "is_null_like",
    "is_true",
    "mean_from_parts",
    "null_if_null_like",
    "percent",
    "wall_clock",
    "ratio",
    "strip_ws",
]
