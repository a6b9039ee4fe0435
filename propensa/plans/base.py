"""Jobs that build, score and summarize the customer base from the seven raw sources.

Every job takes the Spark session and the folder that holds the sources (one
``<name>.parquet`` per source), or a mapping from source names to locations, and returns a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from propensa.config import SCORE
from propensa.operators import base as base_ops
from propensa.operators import ledgers as ledger_ops
from propensa.operators.customers import customer_dedup as dedup_customers
from propensa.operators.customers import income_estimate as max_estimate
from propensa.operators.reports import segment_summary as summarize_tiers
from propensa.operators.scoring import ScoreRun, score_base
from propensa.sources import load_sources, source_locations, source_row_counts, write_csv
from propensa.storage import cut_lineage, output_path, publish, publish_with


def open_sources(spark: SparkSession, source_dir: str | Mapping) -> dict[str, DataFrame]:
    """Open, check and register the seven sources found under ``source_dir``, or at the location
    that a mapping gives for each."""
    return load_sources(spark, source_locations(source_dir))


def lazy_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer base as a plan, for jobs that read a few of its columns once."""
    return base_ops.customer_base(open_sources(spark, source_dir))


def build_base(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """The customer base, materialized and read back.

    ``published`` makes it the current version at its stable output location;
    otherwise it goes to a fresh intermediate table, so jobs running side by side never
    overwrite a table another one is reading.
    """
    base = lazy_base(spark, source_dir)
    if published:
        return publish(base, output_path(spark, "base_analitica_cliente", scope=source_dir))
    return cut_lineage(base, "base")


def build_scored(spark: SparkSession, source_dir: str, published: bool = False) -> ScoreRun:
    """Scores the materialized base. Unless published, the score stays an expression over the
    base: a later pass computes the columns it reads, and no second wide table is written."""
    run = score_base(build_base(spark, source_dir, published), SCORE)
    if not published:
        return run
    scored = publish(run.scored, output_path(spark, "base_analitica_scored", scope=source_dir))
    return ScoreRun(scored, run.scale, run.tier_high, run.tier_mid, run.amount_cap)


# --- jobs ---------------------------------------------------------------------------------


def load_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the seven sources after the schema checks."""
    return source_row_counts(open_sources(spark, source_dir))


def customer_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer base, written to its output location (replacing the previous one)."""
    return build_base(spark, source_dir, published=True)


def scored_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scored base; also writes the heuristic tier summary next to it."""
    run = build_scored(spark, source_dir, published=True)
    path = output_path(spark, "resumen_segmentos", scope=source_dir)
    publish_with(spark, path, lambda version: write_csv(summarize_tiers(run.scored), version, single_file=True))
    return run.scored


def customer_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_customers(open_sources(spark, source_dir)["clientes"])


def income_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_estimate(open_sources(spark, source_dir)["estimador_ing"])


def _rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_ops.ledger_rollups(open_sources(spark, source_dir))


def balance_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_ops.balance_profile(_rollups(spark, source_dir))


def active_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_ops.active_months(_rollups(spark, source_dir))


def subproduct_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_ops.subproduct_balances(open_sources(spark, source_dir))


def latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_ops.latest_balance(_rollups(spark, source_dir))


def ledger_feature_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rollups(spark, source_dir)


def customer_feature_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_ops.customer_feature_join(open_sources(spark, source_dir))


def zero_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_ops.zero_fill(base_ops.customer_feature_join(open_sources(spark, source_dir)))


def financial_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_ops.financial_capacity(zero_fill(spark, source_dir))


def holding_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_ops.holding_flags(zero_fill(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize_tiers(build_scored(spark, source_dir).scored)
