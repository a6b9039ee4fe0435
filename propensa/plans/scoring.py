"""Jobs that expose each step of the heuristic score and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import ID, MODEL, PROJECT_PROBS, SCORE, SCORED_COLUMNS
from propensa.operators import reports
from propensa.operators import scoring as sc
from propensa.operators.quantiles import approx_quantiles as approx_q
from propensa.operators.quantiles import exact_quantiles as exact_q
from propensa.operators.quantiles import quantile_table
from propensa.plans.base import build_base, build_scored, lazy_base

QUANTILE_COLUMNS = ("ingreso_disponible_mensual", "riqueza_neta", "estimador_ingreso", "inv_last", "inv_hist")


def _totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.with_investment_totals(build_base(spark, source_dir))


def product_usage_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    base = lazy_base(spark, source_dir)
    return base.select(ID, *[c.alias(n) for n, c in sc.usage_flags().items()])


def investment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.with_investment_totals(lazy_base(spark, source_dir)).select(ID, "inv_last", "inv_hist", "inv_months")


def exact_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact interpolated quantiles of five customer measures at the project's probabilities."""
    values = exact_q(_totals(spark, source_dir), list(QUANTILE_COLUMNS), list(PROJECT_PROBS))
    return quantile_table(spark, values)


def approx_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same quantiles from bounded sketches, within a rank error of n / 10,000."""
    values = approx_q(_totals(spark, source_dir), list(QUANTILE_COLUMNS), list(PROJECT_PROBS))
    return quantile_table(spark, values)


def attach_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every base row with the four 95th percentiles that scale the score."""
    totals = _totals(spark, source_dir)
    stats = sc.scale_stats(totals)
    return totals.select(
        ID,
        _double(stats.disponible).alias("q_disponible"),
        _double(stats.riqueza).alias("q_riqueza"),
        _double(stats.inv_last).alias("q_inv_last"),
        _double(stats.estimador).alias("q_estimador"),
    )


def _double(v: float | None) -> F.Column:
    return F.lit(v).cast("double")


def log_p95_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    totals = _totals(spark, source_dir)
    stats = sc.scale_stats(totals)
    return totals.select(
        ID,
        sc.log_scale(F.col("ingreso_disponible_mensual"), stats.disponible).alias("l_disponible"),
        sc.log_scale(F.col("riqueza_neta"), stats.riqueza).alias("l_riqueza"),
        sc.log_scale(F.col("inv_last"), stats.inv_last).alias("l_inv_last"),
        sc.log_scale(F.col("estimador_ingreso"), stats.estimador).alias("l_estimador"),
    )


def traction_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.with_investment_totals(lazy_base(spark, source_dir)).select(ID, sc.traction(SCORE).alias("traccion"))


def _components(spark: SparkSession, source_dir: str) -> DataFrame:
    totals = _totals(spark, source_dir)
    parts = sc.components(sc.scale_stats(totals))
    return totals.select(
        "*", *[c.alias(n) for n, c in parts.items()], sc.score_from_components(parts).alias("score_adopcion")
    )


def adoption_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return _components(spark, source_dir).select(ID, "score_adopcion")


def score_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return _components(spark, source_dir).select(
        ID, "c_disponible", "c_riqueza", "c_inv_last", "c_traccion", "c_estimador", "c_flag", "score_adopcion"
    )


def priority_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    run = build_scored(spark, source_dir)
    return run.scored.select(ID, "score_adopcion", "segmento_prioridad")


def approx_priority_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tiers from sketch-based cuts, for populations too large for exact quantiles."""
    scored = _components(spark, source_dir).select(ID, "score_adopcion")
    qs = approx_q(scored, ["score_adopcion"], [SCORE.tier_high_p, SCORE.tier_mid_p], accuracy=100_000)
    tier = sc.tier(F.col("score_adopcion"), qs[("score_adopcion", SCORE.tier_high_p)], qs[("score_adopcion", SCORE.tier_mid_p)])
    return scored.select(ID, "score_adopcion", tier.alias("segmento_prioridad"))


def potential_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = sc.with_investment_totals(build_scored(spark, source_dir).scored)
    return scored.select(ID, sc.potential_amount(F.col("score_adopcion"), SCORE).alias("monto_sin_tope"))


def winsorize_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_scored(spark, source_dir).scored.select(ID, "monto_potencial_12m")


def conservative_scenario(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_scored(spark, source_dir).scored.select(ID, "monto_potencial_12m_conservador")


def tier_mix_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tier_mix_by_segment(build_scored(spark, source_dir).scored)


def amount_by_tier_and_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.amount_by_tier_and_segment(build_scored(spark, source_dir).scored)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dashboard: every combination of demographics and tier, with subtotals."""
    return reports.dashboard_cube(build_scored(spark, source_dir).scored)


def top_customers_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign list without a model: the highest heuristic scores."""
    scored = build_scored(spark, source_dir).scored.select(*SCORED_COLUMNS)
    return reports.top_customers(scored, "score_adopcion", MODEL.campaign_size)


def product_family_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_family_mix(lazy_base(spark, source_dir))
