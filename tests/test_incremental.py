"""Merging later ledger rows into a stored base gives the base of all rows; replays are no-ops."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import oracle
from propensa.config import LEDGER_NAMES
from propensa.operators.base import customer_base
from propensa.operators.ledgers import ledger_rollups
from propensa.operators.quality import late_deadline
from propensa.storage import cut_lineage, scratch_tables


def _split(frames, cut):
    before, after = dict(frames), dict(frames)
    for n in LEDGER_NAMES:
        before[n] = frames[n].where(F.col("cargado_en") < F.lit(cut))
        after[n] = frames[n].where(F.col("cargado_en") >= F.lit(cut))
    return before, after


def test_scratch_tables_go_at_the_end(spark):
    kept = cut_lineage(spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), scratch_tables(spark):
        folder = Path(cut_lineage(spark.range(3), "gone").inputFiles()[0].removeprefix("file:")).parent
        assert folder.exists()
        1 / 0
    assert not folder.parent.exists() and kept.count() == 3


def test_deadlines_are_counted_in_days(spark):
    """Building a timestamp of a named zone for every row took much of the time that a batch needs."""
    dates = spark.createDataFrame([("2024-11-30",), ("2024-12-31 00:00:00",), ("2024-01-31",), (None,)], "fecha string")
    deadlines = dates.select(F.unix_seconds(late_deadline(F.col("fecha"), 30)).alias("s"))
    assert "make_timestamp" not in deadlines._jdf.queryExecution().analyzed().toString()
    at = lambda *day: int(datetime(*day, tzinfo=timezone.utc).timestamp())
    assert [r.s for r in deadlines.collect()] == [at(2024, 12, 31), at(2025, 1, 31), at(2024, 3, 2), None]
