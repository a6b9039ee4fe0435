"""Hand-worked cases for rules on time, text, categories, published versions and reports. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from propensa.operators import quality, reports
from propensa.operators.prep import fit_features
from propensa.plans.recalculation import run_label
from propensa.storage import current_version, publish


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_rows_are_judged_in_utc_whatever_the_session(new_york):
    # February 2024 ends on 1 March at 00:00 UTC; 30 days later is 31 March, after New York's clocks changed.
    utc = lambda *parts: datetime(*parts, tzinfo=timezone.utc)
    rows = [("aho_cte", "2024-02-10", utc(2024, 3, 31)), ("aho_cte", "2024-02-10", utc(2024, 3, 31, 0, 0, 1))]
    found = quality.late_ledger_rows(new_york.createDataFrame(rows, "ledger string, fecha string, cargado_en timestamp"))
    assert [(r.mes, r.filas, r.tardias) for r in found.collect()] == [("2024-02", 2, 1)]


def test_distinct_values_by_value_not_by_text(new_york):
    # 05:30 and 06:30 UTC on 3 November 2024 both read 01:30 in New York.
    rows = [(0.0, datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc)), (-0.0, datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc)), (None, None)]
    found = quality.source_quality_profile({"s": new_york.createDataFrame(rows, "x double, t timestamp")})
    assert {(r.columna, r.filas, r.nulos, r.distintos) for r in found.collect()} == {("x", 3, 1, 1), ("t", 3, 1, 2)}


def test_segments_lose_all_surrounding_white_space(spark):
    rows = [("\tPyme \n", "Alta"), ("pyme", "Baja"), (None, "Baja")]
    found = reports.tier_mix_by_segment(spark.createDataFrame(rows, "desc_segmento string, segmento_prioridad string"))
    assert {(r.segmento, r.segmento_prioridad, r.clientes, r.share) for r in found.collect()} == {("pyme", "Alta", 1, 0.5), ("pyme", "Baja", 1, 0.5), (None, "Baja", 1, 1.0)}


def test_ten_thousand_and_one_categories(spark):
    names = sorted(f"c{i}" for i in range(10_001))
    train = spark.createDataFrame([(float(i % 3), name) for i, name in enumerate([*names, names[3]])], "x double, c string").repartition(5)
    model = fit_features(train, ["x"], ["c"])
    rows = spark.createDataFrame([(1, 8.0, names[-1]), (2, None, None), (3, 0.0, "unseen")], "numero_id long, x double, c string")
    assert {r.posicion: r.categoria for r in model.categories.collect()} == dict(enumerate(names))
    found = {r.numero_id: r.features for r in model.transform(rows).select("numero_id", model.features()).collect()}
    assert all(len(v) == 10_002 for v in found.values())
    assert (found[1][0], found[1][-1], sum(found[1][1:])) == (8.0 / model.scales["x"], 1.0, 1.0)
    assert (found[2][0], found[2][4], sum(found[2][1:])) == (1.0 / model.scales["x"], 1.0, 1.0)
    assert sum(found[3]) == 0.0


def test_a_new_version_leaves_earlier_results_readable(spark, scratch_dir):
    path = f"{scratch_dir}/out"
    first = publish(spark.range(3), path)
    second = publish(spark.range(5), path)
    assert (first.count(), second.count(), spark.read.parquet(current_version(spark, path)).count()) == (3, 5, 5)


def test_changed_sources_name_another_run(spark, scratch_dir):
    ledger = "numero_id long, fecha string, saldo double, producto string, cargado_en timestamp"
    tables = {"clientes": "numero_id long", **{n: ledger for n in ("aho_cte", "bolsillos", "fiducuenta", "inv_virtual_cdt", "invesbot")}}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.createDataFrame([(1,)], "numero_id long").write.mode("append").parquet(f"{scratch_dir}/clientes.parquet")
    label = lambda: run_label(spark, scratch_dir, {n: spark.read.parquet(f"{scratch_dir}/{n}.parquet") for n in tables})
    before = label()
    assert label() == before
    spark.createDataFrame([(2,)], "numero_id long").write.mode("append").parquet(f"{scratch_dir}/clientes.parquet")
    assert label() != before and label().startswith("empty-")


def test_segment_summary_by_hand(spark):
    rows = [(1, "Alta", 0.9, 10.0, 3.0), (2, "Alta", 0.7, 30.0, 9.0), (None, "Baja", 0.1, 1.0, 0.3), (3, "Baja", 0.1, 1.0, 0.3)]
    scored = spark.createDataFrame(rows, "numero_id long, segmento_prioridad string, score_adopcion double, monto_potencial_12m double, monto_potencial_12m_conservador double")
    found = {r[0]: tuple(r)[1:] for r in reports.segment_summary(scored).collect()}
    assert found["Alta"] == pytest.approx((2, 0.8, 40.0, 12.0)) and found["Baja"] == pytest.approx((1, 0.1, 2.0, 0.6))
