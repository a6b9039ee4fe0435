"""Explainable adoption score, priority tiers and 12-month potential amounts.

Population statistics (the 95th percentiles of the scale, the tier cuts and the amount cap) are
computed in batched exact-quantile passes and come back as a handful of numbers, which enter the
row expressions as literals: every per-row step is a projection inside whole-stage code
generation, with no join against the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.config import (
    BASE_COLUMNS,
    SCORE,
    TIER_HIGH,
    TIER_LOW,
    TIER_MID,
    ScoreConfig,
)
from propensa.functions import clip, flag
from propensa.operators.quantiles import exact_quantiles

# Measures that the score log-scales against their own 95th percentile.
SCALED = {
    "disponible": "ingreso_disponible_mensual",
    "riqueza": "riqueza_neta",
    "inv_last": "inv_last",
    "estimador": "estimador_ingreso",
}


def inv_last() -> Column:
    return (
        F.coalesce(F.col("fidu_saldo_last"), F.lit(0.0))
        + F.coalesce(F.col("cdt_saldo_last"), F.lit(0.0))
        + F.coalesce(F.col("inv_saldo_last"), F.lit(0.0))
    )


def inv_hist() -> Column:
    return (
        F.coalesce(F.col("fidu_saldo_sum"), F.lit(0.0))
        + F.coalesce(F.col("cdt_saldo_sum"), F.lit(0.0))
        + F.coalesce(F.col("inv_saldo_sum"), F.lit(0.0))
    )


def inv_months() -> Column:
    return (
        F.coalesce(F.col("fidu_n_meses"), F.lit(0))
        + F.coalesce(F.col("cdt_n_meses"), F.lit(0))
        + F.coalesce(F.col("inv_n_meses"), F.lit(0))
    ).cast("double")


def with_investment_totals(base: DataFrame) -> DataFrame:
    """Adds inv_last, inv_hist and inv_months (NULL counting as 0); not part of any output."""
    return base.withColumns({"inv_last": inv_last(), "inv_hist": inv_hist(), "inv_months": inv_months()})


def nonneg(x: Column) -> Column:
    """``s = max(coalesce(x, 0), 0)``, the input of the log scale."""
    return F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(0.0))


def log_scale(x: Column, q: float | None) -> Column:
    """``min(ln(1 + s) / ln(1 + q), 1)``; 0 on every row when the quantile is not positive."""
    if q is None or q <= 0:
        return F.lit(0.0)
    return F.least(F.log1p(nonneg(x)) / F.lit(float(math.log1p(q))), F.lit(1.0))


def traction(cfg: ScoreConfig = SCORE) -> Column:
    return clip(F.col("inv_months") / F.lit(cfg.horizon_months), 0.0, 1.0)


@dataclass(frozen=True)
class ScaleStats:
    """95th percentiles of the four scaled measures (after ``max(x, 0)``)."""

    disponible: float | None
    riqueza: float | None
    inv_last: float | None
    estimador: float | None


def scale_stats(with_totals: DataFrame, cfg: ScoreConfig = SCORE, rows: int | None = None) -> ScaleStats:
    """``rows``, when known, is the number of rows (the scaled measures are never NULL)."""
    cols = {k: nonneg(F.col(c)).alias(k) for k, c in SCALED.items()}
    counts = None if rows is None else {k: rows for k in cols}
    qs = exact_quantiles(with_totals.select(*cols.values()), list(cols), [cfg.scale_p], counts=counts)
    return ScaleStats(*[qs[(k, cfg.scale_p)] for k in SCALED])


def components(stats: ScaleStats, cfg: ScoreConfig = SCORE) -> dict[str, Column]:
    """The six weighted components, in the order they add up to the score."""
    return {
        "c_disponible": log_scale(F.col("ingreso_disponible_mensual"), stats.disponible) * F.lit(cfg.w_disponible),
        "c_riqueza": log_scale(F.col("riqueza_neta"), stats.riqueza) * F.lit(cfg.w_riqueza),
        "c_inv_last": log_scale(F.col("inv_last"), stats.inv_last) * F.lit(cfg.w_inv_last),
        "c_traccion": traction(cfg) * F.lit(cfg.w_traccion),
        "c_estimador": log_scale(F.col("estimador_ingreso"), stats.estimador) * F.lit(cfg.w_estimador),
        "c_flag": clip(F.coalesce(F.col("tiene_productos_inversion"), F.lit(0)).cast("double"), 0.0, 1.0)
        * F.lit(cfg.w_flag),
    }


def score_from_components(parts: dict[str, Column]) -> Column:
    total = None
    for c in parts.values():
        total = c if total is None else total + c
    return clip(total, 0.0, 1.0)


def tier(x: Column, high: float | None, mid: float | None) -> Column:
    """'Alta' at or above the high cut, else 'Media' at or above the mid cut, else 'Baja'.

    Thresholds, not ranks: ties at a cut all move up.
    """
    if high is None or mid is None:
        return F.lit(None).cast("string")
    return (
        F.when(x >= F.lit(high), F.lit(TIER_HIGH))
        .when(x >= F.lit(mid), F.lit(TIER_MID))
        .otherwise(F.lit(TIER_LOW))
    )


def tier_cuts(df: DataFrame, column: str, cfg: ScoreConfig = SCORE) -> tuple[float | None, float | None]:
    qs = exact_quantiles(df, [column], [cfg.tier_high_p, cfg.tier_mid_p])
    return qs[(column, cfg.tier_high_p)], qs[(column, cfg.tier_mid_p)]


def potential_amount(score: Column, cfg: ScoreConfig = SCORE) -> Column:
    """Uncapped amount: capacity, wealth and investments, modulated by the score."""
    base = (
        F.greatest(F.coalesce(F.col("ingreso_disponible_mensual"), F.lit(0.0)), F.lit(0.0))
        * F.lit(cfg.months_per_year)
        * F.lit(cfg.rate_income)
        + F.greatest(F.coalesce(F.col("riqueza_neta"), F.lit(0.0)), F.lit(0.0)) * F.lit(cfg.rate_wealth)
        + F.greatest(F.col("inv_last"), F.lit(0.0)) * F.lit(cfg.rate_investment)
    )
    return base * (F.lit(cfg.score_floor) + F.lit(cfg.score_slope) * score)


def cap(x: Column, ceiling: float | None) -> Column:
    if ceiling is None:
        return x
    return F.when(x > F.lit(ceiling), F.lit(ceiling)).otherwise(x)


def usage_flags() -> dict[str, Column]:
    return {
        "usa_invesbot": flag(F.coalesce(F.col("inv_n_reg"), F.lit(0)) > 0),
        "usa_cdt_o_virtual": flag(F.coalesce(F.col("cdt_n_reg"), F.lit(0)) > 0),
        "usa_fiducuenta": flag(F.coalesce(F.col("fidu_n_reg"), F.lit(0)) > 0),
    }


@dataclass(frozen=True)
class ScoreRun:
    """A scored base with the statistics that produced it."""

    scored: DataFrame
    scale: ScaleStats
    tier_high: float | None
    tier_mid: float | None
    amount_cap: float | None


def score_base(base: DataFrame, cfg: ScoreConfig = SCORE) -> ScoreRun:
    """The 56-column scored base. ``base`` should be materialized: it is read by two statistics
    passes and the final projection."""
    totals = with_investment_totals(base)
    rows = base.count()  # score and amount are never NULL: every statistic counts every row
    stats = scale_stats(totals, cfg, rows)
    score = score_from_components(components(stats, cfg))
    raw = totals.select(
        *BASE_COLUMNS, "inv_last", score.alias("score_adopcion")
    ).withColumn("monto_sin_tope", potential_amount(F.col("score_adopcion"), cfg))
    probs = [cfg.tier_mid_p, cfg.tier_high_p, cfg.cap_p]
    qs = exact_quantiles(
        raw, ["score_adopcion", "monto_sin_tope"], probs, counts={"score_adopcion": rows, "monto_sin_tope": rows}
    )
    high, mid = qs[("score_adopcion", cfg.tier_high_p)], qs[("score_adopcion", cfg.tier_mid_p)]
    ceiling = qs[("monto_sin_tope", cfg.cap_p)]
    capped = cap(F.col("monto_sin_tope"), ceiling)
    scored = raw.select(
        *BASE_COLUMNS,
        "score_adopcion",
        tier(F.col("score_adopcion"), high, mid).alias("segmento_prioridad"),
        capped.alias("monto_potencial_12m"),
        (capped * F.lit(cfg.conservative)).alias("monto_potencial_12m_conservador"),
        *[c.alias(n) for n, c in usage_flags().items()],
    )
    return ScoreRun(scored, stats, high, mid, ceiling)


def ml_amounts(amount: Column, prob: Column, cfg: ScoreConfig = SCORE) -> tuple[Column, Column]:
    """Capped amount adjusted by a probability, and its conservative share; no further cap."""
    adjusted = amount * (F.lit(cfg.ml_floor) + F.lit(cfg.ml_slope) * prob)
    return adjusted, adjusted * F.lit(cfg.conservative)

