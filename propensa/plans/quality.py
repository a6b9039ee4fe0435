"""Jobs that profile the raw sources and the ledgers' portfolio trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import LEDGER_NAMES, SOURCE_NAMES
from propensa.operators import customers, quality
from propensa.operators.ledgers import stacked_ledgers
from propensa.operators.quantiles import quantile_values
from propensa.plans.base import open_sources
from propensa.sources import open_location, source_locations

BALANCE_PROBS = (0.50, 0.70, 0.80, 0.90, 0.95, 0.99)


def _stacked(spark: SparkSession, source_dir: str, with_loaded_at: bool = False) -> DataFrame:
    return stacked_ledgers(open_sources(spark, source_dir), with_loaded_at=with_loaded_at)


def orphan_ledger_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_ids(open_sources(spark, source_dir))


def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.duplicate_customer_records(open_sources(spark, source_dir)["clientes"])


def last_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.last_date_conflicts(_stacked(spark, source_dir))


def source_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column, as the sources are stored."""
    raw = {}
    for name, location in source_locations(source_dir, SOURCE_NAMES).items():
        raw[name] = open_location(spark, location)
    open_sources(spark, source_dir)  # schema checks
    return quality.source_quality_profile(raw)


def ledger_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ledger_repeated_rows(open_sources(spark, source_dir))


def late_ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_ledger_rows(_stacked(spark, source_dir, with_loaded_at=True))


def monthly_ledger_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.monthly_ledger_totals(_stacked(spark, source_dir))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_active_customers(_stacked(spark, source_dir))


def ledger_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact interpolated balance quantiles of each ledger over all of its rows."""
    stacked = _stacked(spark, source_dir)
    gid = F.create_map(*[x for i, n in enumerate(LEDGER_NAMES) for x in (F.lit(n), F.lit(i))])[F.col("ledger")]
    long_df = stacked.select(gid.alias("gid"), F.col("saldo").alias("v")).where(F.col("v").isNotNull())
    values = quantile_values(long_df, len(LEDGER_NAMES), list(BALANCE_PROBS))
    rows = [(n, float(p), values[(i, p)]) for i, n in enumerate(LEDGER_NAMES) for p in BALANCE_PROBS]
    return spark.createDataFrame(rows, "ledger string, p double, valor double")
