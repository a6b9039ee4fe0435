"""The customer base: one wide feature row per customer.

The spine is the deduplicated customer master. Every other input is first aggregated to one row
per id and then left-joined on ``numero_id``. All joined sides come out of an aggregate that is
hash-partitioned on the id, so the chain of sort-merge joins reuses that partitioning and adds no
further exchange; adaptive execution turns a side into a broadcast only when its measured size
allows it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.config import (
    BASE_COLUMNS,
    CUSTOMERS,
    ESTIMATES,
    ID,
    JOINED_COLUMNS,
    LEDGER_COUNT_COLUMNS,
    LEDGERS,
    ZERO_FILL_COLUMNS,
)
from propensa.functions import flag, floor_at
from propensa.operators.customers import customer_dedup, income_estimate
from propensa.operators.ledgers import prefix_columns, prefixed_rollup


def customer_feature_join(
    frames: Mapping[str, DataFrame], rollups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Deduplicated customers left-joined with the estimate and the five ledger rollups.

    Every customer is kept; ids of other sources that no customer has are dropped, and the
    NULL-id customer matches nothing. No zero filling. ``rollups`` may supply precomputed
    per-ledger rollups (id plus the rollup columns) in place of aggregating the ledgers.
    """
    joined = customer_dedup(frames[CUSTOMERS]).join(income_estimate(frames[ESTIMATES]), ID, "left")
    for spec in LEDGERS:
        if rollups is None:
            side = prefixed_rollup(frames[spec.source], spec)
        else:
            side = prefix_columns(rollups[spec.source], spec)
        joined = joined.join(side, ID, "left")
    return joined.select(*JOINED_COLUMNS)


def zero_fill(joined: DataFrame) -> DataFrame:
    """NULL becomes 0 in the forty numeric columns; id and text columns are untouched."""
    counts = set(LEDGER_COUNT_COLUMNS)
    cols = []
    for c in joined.columns:
        if c in ZERO_FILL_COLUMNS:
            zero = F.lit(0).cast("long") if c in counts else F.lit(0.0)
            cols.append(F.coalesce(F.col(c), zero).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def disposable_income() -> "F.Column":
    return floor_at(F.col("ingresos_mensuales") - F.col("total_egresos_mensuales"), 0.0)


def net_worth() -> "F.Column":
    return floor_at(F.col("total_activos") - F.col("total_pasivos"), 0.0)


def investment_holder() -> "F.Column":
    return flag((F.col("fidu_n_reg") + F.col("cdt_n_reg") + F.col("inv_n_reg")) > 0)


def savings_holder() -> "F.Column":
    return flag((F.col("aho_n_reg") + F.col("bol_n_reg")) > 0)


def financial_capacity(rows: DataFrame) -> DataFrame:
    """Disposable income and net worth, floored at zero; NULL operands give NULL."""
    return rows.select(
        ID,
        disposable_income().alias("ingreso_disponible_mensual"),
        net_worth().alias("riqueza_neta"),
    )


def holding_flags(rows: DataFrame) -> DataFrame:
    """Whether the customer has any row in an investment ledger and in a savings ledger."""
    return rows.select(
        ID,
        investment_holder().alias("tiene_productos_inversion"),
        savings_holder().alias("tiene_productos_ahorro"),
    )


def customer_base(frames: Mapping[str, DataFrame], rollups: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The 49-column customer base as one lazy plan."""
    filled = zero_fill(customer_feature_join(frames, rollups))
    return filled.select(
        *filled.columns,
        disposable_income().alias("ingreso_disponible_mensual"),
        net_worth().alias("riqueza_neta"),
        investment_holder().alias("tiene_productos_inversion"),
        savings_holder().alias("tiene_productos_ahorro"),
    ).select(*BASE_COLUMNS)
