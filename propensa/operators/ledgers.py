"""Per-customer ledger features.

Each ledger is aggregated once, grouped by customer id: row count, distinct months, balance
sum, mean and maximum, the sub-product token sums and the balance on the most recent row.
The most recent row is found with ``max`` over an ordering struct rather than a window, so the
whole rollup is one hash aggregate with map-side partial aggregation: a customer that owns a
large share of a ledger collapses to one partial row per input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.config import ID, LEDGERS, LedgerSpec
from propensa.functions import contains_ci, latest_key, month_of

ROLLUP_COLUMNS = (
    "n_reg",
    "n_meses",
    "saldo_sum",
    "saldo_avg",
    "saldo_max",
    "saldo_last",
    "sub1_saldo_sum",
    "sub2_saldo_sum",
)


def _token_sum(spec: LedgerSpec, i: int):
    if i >= len(spec.tokens):
        return F.lit(None).cast("double")
    _, token = spec.tokens[i]
    matched = F.when(contains_ci(F.col("producto"), token), F.col("saldo")).otherwise(F.lit(0.0))
    return F.coalesce(F.sum(matched), F.lit(0.0))


def ledger_rollup(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """All per-id features of one ledger in a single aggregate.

    NULL ids form one group. ``n_reg`` counts every row; sums, mean and maximum skip NULL
    balances; ``n_meses`` counts distinct year-months, NULL dates skipped; ``saldo_last`` is the
    balance of the row with the greatest date as text (NULL dates last), ties going to the
    larger balance with NULL last. ``sub1``/``sub2`` are the token sums (NULL for ledgers
    without a product name).
    """
    last = F.max(latest_key(F.col("fecha"), F.col("saldo")))
    return ledger.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_reg"),
        F.count_distinct(month_of(F.col("fecha"))).alias("n_meses"),
        F.sum("saldo").alias("saldo_sum"),
        F.avg("saldo").alias("saldo_avg"),
        F.max("saldo").alias("saldo_max"),
        last.getField("saldo").alias("saldo_last"),
        _token_sum(spec, 0).alias("sub1_saldo_sum"),
        _token_sum(spec, 1).alias("sub2_saldo_sum"),
    )


def ledger_rollups(frames: Mapping[str, DataFrame], specs: Iterable[LedgerSpec] = LEDGERS) -> DataFrame:
    """The rollups of several ledgers stacked, with the ledger's source name in ``ledger``."""
    parts = [
        ledger_rollup(frames[s.source], s).select(F.lit(s.source).alias("ledger"), ID, *ROLLUP_COLUMNS)
        for s in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def prefixed_rollup(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """One ledger's rollup under the customer base's column names (``aho_n_reg`` ...)."""
    return prefix_columns(ledger_rollup(ledger, spec), spec)


def prefix_columns(rollup: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Renames a rollup (id plus ``ROLLUP_COLUMNS``) to the base's names for ``spec``."""
    p = spec.prefix
    cols = [
        F.col(ID),
        F.col("n_reg").alias(f"{p}_n_reg"),
        F.col("n_meses").alias(f"{p}_n_meses"),
        F.col("saldo_sum").alias(f"{p}_saldo_sum"),
        F.col("saldo_avg").alias(f"{p}_saldo_avg"),
        F.col("saldo_max").alias(f"{p}_saldo_max"),
    ]
    for i, (name, _) in enumerate(spec.tokens):
        cols.append(F.col(f"sub{i + 1}_saldo_sum").alias(name))
    cols.append(F.col("saldo_last").alias(f"{p}_saldo_last"))
    return rollup.select(*cols)


def balance_profile(rollups: DataFrame) -> DataFrame:
    return rollups.select("ledger", ID, "n_reg", "saldo_sum", "saldo_avg", "saldo_max")


def active_months(rollups: DataFrame) -> DataFrame:
    return rollups.select("ledger", ID, "n_meses")


def latest_balance(rollups: DataFrame) -> DataFrame:
    return rollups.select("ledger", ID, "saldo_last")


def subproduct_balances(frames: Mapping[str, DataFrame], specs: Iterable[LedgerSpec] = LEDGERS) -> DataFrame:
    """Balance sums per ledger, id and product token, all of a ledger's tokens from one aggregation."""
    parts = []
    for s in specs:
        if not s.tokens:
            continue
        sums = frames[s.source].groupBy(ID).agg(*[_token_sum(s, i).alias(f"sub{i}") for i in range(len(s.tokens))])
        tokens = [F.struct(F.lit(token).alias("token"), F.col(f"sub{i}").alias("saldo_sum")) for i, (_, token) in enumerate(s.tokens)]
        parts.append(sums.select(F.lit(s.source).alias("ledger"), ID, F.inline(F.array(*tokens))))
    return reduce(DataFrame.unionByName, parts)


def stacked_ledgers(frames: Mapping[str, DataFrame], specs: Iterable[LedgerSpec] = LEDGERS, with_loaded_at: bool = False) -> DataFrame:
    """All ledger rows in one frame: ledger, numero_id, fecha, producto (NULL where absent),
    saldo and optionally the landing time."""
    parts = []
    for s in specs:
        df = frames[s.source]
        cols = [
            F.lit(s.source).alias("ledger"),
            F.col(ID),
            F.col("fecha"),
            (F.col("producto") if s.has_product else F.lit(None).cast("string")).alias("producto"),
            F.col("saldo"),
        ]
        if with_loaded_at:
            cols.append(F.col("cargado_en"))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)
