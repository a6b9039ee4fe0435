"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_at(x: Column, lo: float) -> Column:
    """``max(x, lo)`` that keeps NULL as NULL (``greatest`` would skip it)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(lo)))


def cap_at(x: Column, hi) -> Column:
    """``min(x, hi)`` that keeps NULL as NULL (``least`` would skip it)."""
    hi_col = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(x, hi_col))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], NULL staying NULL."""
    return cap_at(floor_at(x, lo), hi)


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0))


def month_of(fecha: Column) -> Column:
    """Year-month of a cut date held as text: its first seven characters."""
    return F.substring(fecha.cast("string"), 1, 7)


def contains_ci(text: Column, token: str) -> Column:
    """True when ``text`` contains ``token`` ignoring case; NULL text matches nothing."""
    return F.coalesce(F.upper(text).contains(token.upper()), F.lit(False))


def round_half_up(x: Column, places: int = 6) -> Column:
    """Round half up with ``floor(x * 10^k + 0.5) / 10^k``, the same in every SQL engine."""
    k = float(10**places)
    return F.floor(x * F.lit(k) + F.lit(0.5)) / F.lit(k)


def ratio_or(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is zero or NULL."""
    fallback = F.lit(default).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(
        num.cast("double") / den.cast("double")
    )


def flag(cond: Column) -> Column:
    """0/1 integer flag; NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL, so that NaN never sorts above every number."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def latest_key(fecha: Column, saldo: Column) -> Column:
    """Ordering key of a ledger row for "most recent": dated rows first, greater date, then
    non-NULL balance, then greater balance. The maximum of this struct is the latest row."""
    return F.struct(
        fecha.isNotNull().alias("has_date"),
        fecha.alias("fecha"),
        saldo.isNotNull().alias("has_saldo"),
        saldo.alias("saldo"),
    )
