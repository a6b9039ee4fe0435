"""Jobs that look back in time: the base as a past run saw it, and tier moves since then."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import LEDGER_NAMES, LOADED_AT, SCORE
from propensa.operators import reports
from propensa.operators import runs
from propensa.operators.base import customer_base
from propensa.operators.scoring import score_base
from propensa.plans.base import build_scored, open_sources
from propensa.storage import cut_lineage

AS_OF_DEFAULT = datetime(2025, 2, 10, tzinfo=timezone.utc)
EARLIER_RUN = datetime(2025, 1, 10, tzinfo=timezone.utc)


def landed_by(frames: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    """The sources as they stood at ``as_of``: ledger rows that had landed by then; customers
    and estimates whole. The filter on the landing time is pushed to the Parquet scan."""
    ts = F.lit(as_of.astimezone(timezone.utc))
    out = dict(frames)
    for name in LEDGER_NAMES:
        out[name] = frames[name].where(F.col(LOADED_AT) <= ts)
    return out


def base_as_of(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    return customer_base(landed_by(open_sources(spark, source_dir), as_of))


def scored_as_of(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    """The scored base as a run at ``as_of`` gave it."""
    return score_base(cut_lineage(base_as_of(spark, source_dir, as_of), "base_before"), SCORE).scored


def customer_base_as_of(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF_DEFAULT) -> DataFrame:
    """The customer base rebuilt from ledger rows landed by ``as_of`` (default 2025-02-10 UTC)."""
    return base_as_of(spark, source_dir, as_of)


def tier_migration(spark: SparkSession, source_dir: str, earlier: datetime = EARLIER_RUN) -> DataFrame:
    """Heuristic tier moves from the run as of ``earlier`` to the current run."""
    return reports.tier_migration(scored_as_of(spark, source_dir, earlier), build_scored(spark, source_dir).scored)


def segment_summary_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The heuristic tier summary as each past month's run would have seen it, to show tier drift."""
    return reports.segment_summary(runs.score_runs(open_sources(spark, source_dir)), "mes")


def tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's tiers over the monthly runs, as stretches with a first and a last month."""
    return runs.tier_stretches(runs.score_runs(open_sources(spark, source_dir)))
