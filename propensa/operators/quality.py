"""Data-quality and portfolio-trend reports over the raw sources.

All of them are grouped aggregates; exact distinct counts are written as a group-by on the
distinct key followed by a count, so each level shuffles already-reduced rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.config import CUSTOMERS, ESTIMATES, ID, LEDGERS, LOADED_AT, LedgerSpec
from propensa.functions import month_of

LATE_ALLOWANCE_DAYS = 30
#: Rows that a task groups when hardly any of them are equal.
TASK_ROWS = 250_000


def spread(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Rows with equal keys in one task, with as many tasks as keep each at about ``TASK_ROWS`` of the ``total``.

    Groupings by these keys and more need no further exchange, and their tables don't grow with the input.
    """
    return rows.repartition(math.ceil(total / TASK_ROWS) or 1, *keys)


def orphan_ids(frames: Mapping[str, DataFrame], specs: Iterable[LedgerSpec] = LEDGERS) -> DataFrame:
    """Non-NULL ids of the estimate and the ledgers that no customer-master record has.

    Per-source counts are stacked and anti-joined with the distinct customer ids; Catalyst may
    push the anti-join into each branch, where the shuffle of the customer ids is reused.
    """
    known = frames[CUSTOMERS].where(F.col(ID).isNotNull()).select(ID).distinct()
    counts = reduce(
        DataFrame.unionByName,
        [
            frames[name]
            .where(F.col(ID).isNotNull())
            .groupBy(ID)
            .agg(F.count(F.lit(1)).alias("filas"))
            .select(F.lit(name).alias("fuente"), ID, "filas")
            for name in [ESTIMATES, *[s.source for s in specs]]
        ],
    )
    return counts.join(known, ID, "left_anti").select("fuente", ID, "filas")


def distinct_text(df: DataFrame, column: str) -> Column:
    """Text that is equal exactly for equal values: timestamps as UTC microseconds, and 0.0 for -0.0."""
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)
    return value.cast("string")


def source_quality_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per source and column: rows, NULLs and exact distinct non-NULL values.

    Distinct values are counted on the long (column, value-as-text) form grouped by column and
    value, which spreads every column's values over all tasks.
    """
    parts = []
    for name, df in frames.items():
        cols = df.columns
        nulls = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols]
        )
        null_long = nulls.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("columna"), F.col("_rows").alias("filas"), F.col(f"_n_{c}").alias("nulos"))
                        for c in cols
                    ]
                )
            )
        )
        values = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), distinct_text(df, c).alias("valor")) for c in cols]))
        ).where(F.col("valor").isNotNull())
        distinct = values.distinct().groupBy("columna").agg(F.count(F.lit(1)).alias("distintos"))
        prof = null_long.join(distinct, "columna", "left").select(
            F.lit(name).alias("fuente"),
            "columna",
            F.col("filas").cast("long"),
            F.col("nulos").cast("long"),
            F.coalesce(F.col("distintos"), F.lit(0)).cast("long").alias("distintos"),
        )
        parts.append(prof)
    return reduce(DataFrame.unionByName, parts)


def ledger_repeated_rows(frames: Mapping[str, DataFrame], specs: Iterable[LedgerSpec] = LEDGERS) -> DataFrame:
    """Exact copies, re-sent copies (same values, later landing) and restated keys per ledger.

    Each grouping builds on the one before, with fewer columns: whole rows, rows without the landing time,
    then customer, date and product. Rows are spread by the last of these, so they move once.
    """
    parts = []
    for s in specs:
        columns = frames[s.source].columns
        sent = [c for c in columns if c != LOADED_AT]
        key = [ID, "fecha"] + (["producto"] if s.has_product else [])
        # Columns outside the key and the balance, if a ledger has any, still tell copies apart.
        balance = [*key, "saldo"]
        rows = spread(frames[s.source], frames[s.source].count(), *key).groupBy(*columns).agg(F.count("*").alias("n"))
        copies = rows.groupBy(*sent).agg(F.sum("n").alias("n"), F.count("*").alias("landed"))
        balances = copies.groupBy(*balance).agg(F.sum("n").alias("n"), F.sum("landed").alias("landed"), F.count("*").alias("distinct"))
        keys = balances.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("n", "landed", "distinct")], F.count("saldo").alias("balances"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
        parts.append(
            keys.agg(
                total("n").alias("filas"),
                total(F.col("n") - F.col("landed")).alias("copias_exactas"),
                total(F.col("landed") - F.col("distinct")).alias("copias_reenviadas"),
                F.count_if(F.col("balances") >= 2).alias("claves_restatadas"),
            ).select(F.lit(s.source).alias("ledger"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def month_end(fecha) -> "F.Column":
    """The first day of the month after the cut month."""
    month = month_of(fecha)
    index = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")  # next month, 0-based
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def late_deadline(fecha, days: int = LATE_ALLOWANCE_DAYS) -> "F.Column":
    """Month end in UTC plus the allowance, as an exact number of 24-hour days in any session time zone.

    Days are counted as whole numbers, as building a timestamp of a named zone for every row is slow.
    """
    return F.timestamp_seconds((F.unix_date(month_end(fecha)).cast("long") + int(days)) * 86_400)


def late_ledger_rows(stacked: DataFrame, days: int = LATE_ALLOWANCE_DAYS) -> DataFrame:
    """Rows per ledger and month, and those landing after month end plus the allowance."""
    late = F.col(LOADED_AT) > late_deadline(F.col("fecha"), days)
    return stacked.groupBy("ledger", month_of(F.col("fecha")).alias("mes")).agg(
        F.count(F.lit(1)).cast("long").alias("filas"),
        F.count_if(F.col("fecha").isNotNull() & late).cast("long").alias("tardias"),
    )


def monthly_ledger_totals(stacked: DataFrame) -> DataFrame:
    """Rows, distinct customers and balance total per ledger and month."""
    per_id = stacked.groupBy("ledger", month_of(F.col("fecha")).alias("mes"), ID).agg(
        F.count(F.lit(1)).alias("n"), F.sum("saldo").alias("s")
    )
    return per_id.groupBy("ledger", "mes").agg(
        F.sum("n").cast("long").alias("filas"),
        F.count(F.col(ID)).cast("long").alias("clientes"),
        F.sum("s").alias("saldo_total"),
    )


def approx_active_customers(stacked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct customers per ledger and month."""
    return stacked.groupBy("ledger", month_of(F.col("fecha")).alias("mes")).agg(
        F.count(F.lit(1)).cast("long").alias("filas"),
        F.approx_count_distinct(ID, rsd).cast("long").alias("clientes_aprox"),
    )


def last_date_conflicts(stacked: DataFrame) -> DataFrame:
    """Customer ledgers whose greatest non-NULL date holds two or more distinct balances.

    Rows are first counted by distinct balance, then by date, and the greatest date's counts win. They are
    spread by date too, so a customer owning a large share of a ledger is no single task.
    """
    known = stacked.where(F.col(ID).isNotNull() & F.col("fecha").isNotNull())
    total = known.count()
    balances = spread(known, total, "ledger", ID, "fecha").groupBy("ledger", ID, "fecha", "saldo").agg(F.count("*").alias("n"))
    dates = balances.groupBy("ledger", ID, "fecha").agg(F.sum("n").alias("filas"), F.count("*").alias("saldos_distintos"))
    last = spread(dates, total, "ledger", ID).groupBy("ledger", ID).agg(F.max(F.struct("fecha", "filas", "saldos_distintos")).alias("last"))
    return last.select("ledger", ID, "last.*").where("saldos_distintos >= 2")
