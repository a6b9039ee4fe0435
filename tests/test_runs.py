"""All monthly runs at once against single runs, tier stretches and subtotals. Hand-made rows are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

import oracle
import pytest
from pyspark.sql import functions as F

from propensa.operators import runs
from propensa.operators.base import customer_base
from propensa.operators.reports import dashboard_cube, segment_summary
from propensa.operators.scoring import score_base
from propensa.plans.base import open_sources
from propensa.plans.history import landed_by
from propensa.storage import cut_lineage


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_runs_equal_single_runs(spark, data_root, folder):
    frames = open_sources(spark, f"{data_root}/{folder}")
    scored = cut_lineage(runs.score_runs(frames), "runs")
    months = runs.run_months(frames)
    assert {r["mes"] for r in scored.select("mes").distinct().collect()} == set(months)
    for month in (months[0], months[len(months) // 2], months[-1]):
        year, number = map(int, month.split("-"))
        end = datetime(year + number // 12, number % 12 + 1, 1, tzinfo=timezone.utc).timestamp() - 1e-6
        single = score_base(cut_lineage(customer_base(landed_by(frames, datetime.fromtimestamp(end, timezone.utc))), "base")).scored
        own = scored.where(F.col("mes") == month)
        columns = [c for c in scored.columns if c != "mes"]
        oracle.assert_same(oracle.spark_frame(own.select(columns)), oracle.spark_frame(single.select(columns)), keys=["numero_id"])
        oracle.assert_same(oracle.spark_frame(segment_summary(own)), oracle.spark_frame(segment_summary(single)))
    history = runs.tier_stretches(scored).collect()
    tiers = {(r["numero_id"], r["mes"]): r["segmento_prioridad"] for r in scored.collect()}
    covered = defaultdict(int)
    for row in history:
        assert row["segmento_prioridad"] != row["tier_anterior"]
        for month in months:
            if row["desde"] <= month <= (row["hasta"] or months[-1]):
                covered[row["numero_id"], month] += 1
                assert tiers[row["numero_id"], month] == row["segmento_prioridad"]
    assert covered == dict.fromkeys(tiers, 1)
    assert sum(row["hasta"] is None for row in history) == len(tiers) // len(months)


def test_stretches_end_when_the_tier_changes(spark):
    rows = [(1, "2024-02", "Alta"), (1, "2024-03", "Alta"), (1, "2024-06", "Baja"), (1, "2024-07", "Alta"), (None, "2024-02", "Baja"), (None, "2024-03", "Baja"), (None, "2024-06", "Baja"), (None, "2024-07", "Baja")]
    found = runs.tier_stretches(spark.createDataFrame(rows, "numero_id long, mes string, segmento_prioridad string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "Alta", "2024-02", "2024-03", None), (1, "Baja", "2024-06", "2024-06", "Alta"), (1, "Alta", "2024-07", None, "Baja"), (None, "Baja", "2024-02", None, None),
    }


def test_subtotals_stay_apart_from_missing_values(spark):
    columns = "numero_id long, grupo_edad string, desc_genero string, desc_segmento string, desc_tipo_de_vivienda string, segmento_prioridad string, tiene_productos_inversion int, score_adopcion double, monto_potencial_12m double, monto_potencial_12m_conservador double"
    rows = [(1, " 26-35", None, "Pyme ", "PROPIA", "Alta", 1, 0.8, 10.0, 3.0), (None, "26-35", "F", "pyme", None, "Baja", 0, 0.2, 20.0, 6.0)]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard_cube(spark.createDataFrame(rows, columns)).collect()}
    everyone = ("TODOS",) * 5
    assert found[everyone] == (2, 1, pytest.approx(0.5), 30.0, 9.0)
    assert found["TODOS", None, "TODOS", "TODOS", "TODOS"] == (1, 1, 0.8, 10.0, 3.0)
    assert found["26-35", "TODOS", "pyme", "TODOS", "TODOS"] == found[everyone]
    subsets = defaultdict(int)
    for key, values in found.items():
        subsets[tuple(value == "TODOS" for value in key)] += values[0]
    assert subsets == dict.fromkeys(subsets, 2) and len(subsets) == 32


def test_scores_are_computed_once_for_all_that_follows(spark, sf0001):
    found = runs.score_runs(open_sources(spark, sf0001))
    assert found.inputFiles() and all("scores_by_run" in path for path in found.inputFiles())
