"""Jobs that follow up on an earlier run: what it estimated against what happened, and what to do next."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from propensa.config import BASE_COLUMNS, DENYLIST, ID, SCORE, ScoreConfig
from propensa.operators import followup, prep
from propensa.operators import scoring as sc
from propensa.plans.base import build_base, build_scored, open_sources
from propensa.plans.history import EARLIER_RUN, base_as_of, scored_as_of
from propensa.storage import cut_lineage, output_path, publish

#: A run far enough back for its 12-month estimates to have come due.
YEAR_EARLIER = datetime(2024, 2, 10, tzinfo=timezone.utc)


def potential_vs_captured(spark: SparkSession, source_dir: str, earlier: datetime = YEAR_EARLIER) -> DataFrame:
    """Adoption and captured balances a year later against the amounts estimated then."""
    return followup.potential_vs_captured(scored_as_of(spark, source_dir, earlier), build_scored(spark, source_dir).scored)


def calibrated_adoption(spark: SparkSession, source_dir: str, earlier: datetime = YEAR_EARLIER) -> DataFrame:
    """Observed chance of a first investment, and expected amount, for today's customers without one."""
    return followup.calibrated_adoption(scored_as_of(spark, source_dir, earlier), build_scored(spark, source_dir).scored)


def feature_drift(spark: SparkSession, source_dir: str, earlier: datetime = EARLIER_RUN) -> DataFrame:
    """How far each model feature and the score moved since an earlier run."""
    before, after = scored_as_of(spark, source_dir, earlier), build_scored(spark, source_dir).scored
    numbers, texts = prep.feature_selection(after.select(*BASE_COLUMNS).schema, DENYLIST)
    return followup.feature_drift(before, after, [*numbers, "score_adopcion"], texts)


def _with_components(base: DataFrame, cfg: ScoreConfig) -> DataFrame:
    totals = sc.with_investment_totals(base)
    parts = sc.components(sc.scale_stats(totals), cfg)
    return totals.select(ID, "inv_last", *[part.alias(name) for name, part in parts.items()])


def weight_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each component of the score decides who is in the priority tiers."""
    return followup.weight_sensitivity(_with_components(build_base(spark, source_dir), SCORE))


def weight_recalibration(spark: SparkSession, source_dir: str, earlier: datetime = YEAR_EARLIER) -> DataFrame:
    """The score's weights refitted to observed growth; every current customer's score under them is
    published as ``score_recalibrado``."""
    full_scale = followup.unweighted()
    before = _with_components(cut_lineage(base_as_of(spark, source_dir, earlier), "base_before"), full_scale)
    now = sc.with_investment_totals(build_base(spark, source_dir))
    refitted = followup.recalibrated_weights(before, now)
    score = sc.score_from_components(sc.components(sc.scale_stats(now), refitted))
    publish(now.select(ID, score.alias("score_adopcion")), output_path(spark, "score_recalibrado", scope=source_dir))
    return followup.weight_changes(spark, SCORE, refitted)


def pilot_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched pilot and control groups within each commercial segment."""
    return followup.pilot_groups(build_scored(spark, source_dir).scored)


def investor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors still active in each month since their first, per commercial segment."""
    return followup.investor_retention(open_sources(spark, source_dir))
