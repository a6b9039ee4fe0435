"""Physical plan checks: one scan per source, no Python on the base path, filters pushed."""

from __future__ import annotations

from datetime import datetime, timezone

from propensa.operators.base import customer_base
from propensa.plans.base import open_sources
from propensa.plans.history import landed_by


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_base_scans_each_source_once_without_python(spark, sf0001):
    plan = _plan(customer_base(open_sources(spark, sf0001)))
    assert plan.count("FileScan parquet") == 7
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_landing_time_filter_reaches_the_scan(spark, sf0001):
    frames = landed_by(open_sources(spark, sf0001), datetime(2025, 1, 1, tzinfo=timezone.utc))
    plan = _plan(frames["aho_cte"])
    assert "PushedFilters: [IsNotNull(cargado_en), LessThanOrEqual(cargado_en" in plan


def test_scoring_stays_in_generated_code(spark, sf0001):
    from propensa.operators.scoring import score_base
    from propensa.storage import cut_lineage

    base = cut_lineage(customer_base(open_sources(spark, sf0001)), "plan_base")
    plan = _plan(score_base(base).scored)
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "EvalPython" not in plan and "Window" not in plan and "Exchange" not in plan
