"""Reusable column expressions."""

from propensa.functions.columns import (
    cap_at,
    clip,
    contains_ci,
    flag,
    floor_at,
    latest_key,
    month_of,
    nan_to_null,
    ratio_or,
    round_half_up,
    zero_if_null,
)

__all__ = [
    "cap_at",
    "clip",
    "contains_ci",
    "flag",
    "floor_at",
    "latest_key",
    "month_of",
    "nan_to_null",
    "ratio_or",
    "round_half_up",
    "zero_if_null",
]
