"""Customer-master and income-estimate operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.config import CUSTOMER_MONEY, CUSTOMER_TEXT, ESTIMATE, ID

CUSTOMER_ATTRIBUTES = CUSTOMER_TEXT + CUSTOMER_MONEY


def customer_dedup(clientes: DataFrame) -> DataFrame:
    """One row per customer id (NULL being one id); each attribute is its own maximum.

    The row may mix values from different records: that is the intended collapse, so
    ``dropDuplicates`` would be wrong. Text compares in binary order, as stored.
    """
    return clientes.groupBy(ID).agg(*[F.max(c).alias(c) for c in CUSTOMER_ATTRIBUTES])


def income_estimate(estimates: DataFrame) -> DataFrame:
    """Highest non-NULL income estimate per id; ids absent from the master are kept."""
    return estimates.groupBy(ID).agg(F.max(ESTIMATE).alias(ESTIMATE))


def duplicate_customer_records(clientes: DataFrame) -> DataFrame:
    """Ids with two or more master records, and whether those records disagree.

    Distinct records are counted over all ten columns with NULLs equal to each other, by
    grouping on the full record first (one shuffle, partial aggregation absorbs repeats).
    """
    cols = [ID, *CUSTOMER_ATTRIBUTES]
    per_record = clientes.where(F.col(ID).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy(ID)
        .agg(F.sum("n").alias("registros"), F.count(F.lit(1)).alias("distintos"))
        .where(F.col("registros") >= 2)
        .select(
            ID,
            F.col("registros").cast("long"),
            F.col("distintos").cast("long"),
            (F.col("distintos") > 1).alias("conflicto"),
        )
    )
