"""Jobs that follow up on an earlier run, against reference SQL, brute force and hand-worked rows. Those rows are made up."""

from __future__ import annotations

import numpy as np
import oracle
import pytest
from pyspark.sql import functions as F

from propensa.config import SCORE
from propensa.operators import followup as ops
from propensa.plans import followup, modeling, sql_catalog
from propensa.plans.followup_sql import PILOT_PAIRS_SQL
from propensa.storage import current_version, output_path

JOBS = {
    "potential_vs_captured": followup.potential_vs_captured,
    "weight_sensitivity": followup.weight_sensitivity,
    "investor_retention": followup.investor_retention,
    "feature_drift": followup.feature_drift,
    "feature_selection": modeling.feature_selection,
}
RUN = "numero_id long, tiene_productos_inversion int, score_adopcion double, monto_potencial_12m double"


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    source_dir = f"{data_root}/{folder}"
    got = oracle.spark_frame(JOBS[name](spark, source_dir))
    oracle.assert_same(got, oracle.duck_frame(oracle.duck(source_dir), sql_catalog.all_sql()[name]))


def test_calibrated_chance_is_the_best_rising_function(spark):
    random = np.random.default_rng(5)
    scores, adopted = random.integers(1, 30, 200) / 100, random.integers(0, 2, 200)
    before = [(i, 0, float(s), 1.0) for i, s in enumerate(scores)] + [(900, 1, 0.9, 1.0)]
    after = [(i, int(y), float(s), 1.0) for i, (s, y) in enumerate(zip(scores, adopted))]
    after += [(1001, 0, 0.0, 10.0), (None, 0, 0.1049, 10.0), (1002, 0, 1.0, 10.0)]
    found = ops.calibrated_adoption(spark.createDataFrame(before, RUN), spark.createDataFrame(after, RUN)).collect()
    known = sorted(set(scores))
    mean = lambda low, high: adopted[(scores >= low) & (scores <= high)].mean()
    want = {at: max(min(mean(low, high) for high in known if high >= at) for low in known if low <= at) for at in known}
    chance = lambda score: want[max([s for s in known if s <= score], default=known[0])]
    assert len(found) == (adopted == 0).sum() + 3
    assert all(r.prob_adopcion == pytest.approx(chance(r.score_adopcion)) for r in found)
    assert {r.numero_id: r.monto_esperado for r in found}[None] == pytest.approx(10 * chance(0.1049))


def test_nobody_to_learn_from(spark):
    today = spark.createDataFrame([(1, 0, 0.5, 2.0)], RUN)
    assert [tuple(r) for r in ops.calibrated_adoption(today.limit(0), today).collect()] == [(1, 0.5, None, None)]


def test_one_outcome_for_all(spark):
    today = spark.createDataFrame([(1, 0, 0.5, 2.0), (2, 0, 0.1, 2.0)], RUN)
    assert {r.prob_adopcion for r in ops.calibrated_adoption(today, today).collect()} == {0.0}


def test_weights_fit_best_without_negative_ones():
    random = np.random.default_rng(3)
    columns = random.random((400, 6))
    columns[:, 5] = 0.5
    outcome = (columns @ [0.6, 0.3, -0.5, 0.0, 0.2, 0.0] + random.normal(0, 0.1, 400) > 0.4).astype(float)
    centred, aim = columns - columns.mean(axis=0), outcome - outcome.mean()
    found = ops.nonnegative_fit(centred.T @ centred / 400, centred.T @ aim / 400)
    slope = centred.T @ (centred @ found - aim) / 400
    # At the optimum the error falls in no permitted direction.
    assert (found >= 0).all() and (slope > -1e-12).all() and abs(slope @ found) < 1e-12
    assert found[2] == 0 and found[5] == 0 and found[0] > 0


def test_recalibrated_weights_and_published_scores(spark, sf0001):
    rows = followup.weight_recalibration(spark, sf0001).collect()
    assert [r.componente for r in rows] == list(ops.WEIGHTS) and [r.peso for r in rows] == [0.28, 0.24, 0.18, 0.12, 0.10, 0.08]
    assert min(r.peso_nuevo for r in rows) >= 0 and sum(r.peso_nuevo for r in rows) == pytest.approx(1)
    scores = spark.read.parquet(current_version(spark, output_path(spark, "score_recalibrado", scope=sf0001)))
    customers = spark.read.parquet(f"{sf0001}/clientes.parquet").select("numero_id").distinct().count()
    assert scores.count() == customers and scores.where(~F.col("score_adopcion").between(0, 1)).isEmpty()


def test_weights_stay_if_nothing_grew(spark):
    names = ", ".join(f"{name} double" for name in ops.WEIGHTS)
    rows = spark.createDataFrame([(1, 5.0, *[0.1] * 6), (None, 0.0, *[0.9] * 6)], f"numero_id long, inv_last double, {names}")
    assert ops.recalibrated_weights(rows, rows) == SCORE
    assert ops.recalibrated_weights(rows.limit(0), rows) == SCORE


def test_pilot_pairs_are_neighbours_by_score(spark, sf0001):
    groups = followup.pilot_groups(spark, sf0001).cache()
    pairs = oracle.spark_frame(groups.select("numero_id", "segmento", "par"))
    oracle.assert_same(pairs, oracle.duck_frame(oracle.duck(sf0001), PILOT_PAIRS_SQL), keys=["numero_id"])
    assert groups.groupBy("segmento", "par", "grupo").count().where("count > 1").isEmpty()


def test_the_draw_is_fair_and_ignores_the_layout(spark):
    rows = spark.range(4000).selectExpr("id as numero_id", "if(id % 2 = 0, ' Pyme', 'pyme ') as desc_segmento", "0.5 as score_adopcion")
    found = {tuple(r) for r in ops.pilot_groups(rows).collect()}
    assert found == {tuple(r) for r in ops.pilot_groups(rows.repartition(7, F.rand(1))).collect()}
    firsts = [group == ops.PILOT for customer, _, _, group in found if customer % 2 == 0]
    assert len(firsts) == 2000 and 0.4 < np.mean(firsts) < 0.6


def test_retention_with_a_pause(spark):
    ledger = lambda *rows: spark.createDataFrame(list(rows), "numero_id long, fecha string")
    texts, money = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda"), ("ingresos_mensuales", "total_egresos_mensuales", "total_activos", "total_pasivos", "total_patrimonio")
    people = spark.createDataFrame([(1, " Pyme"), (2, "pyme"), (None, "pyme")], "numero_id long, desc_segmento string")
    people = people.select("*", *[F.lit(None).cast("string").alias(c) for c in texts if c != "desc_segmento"], *[F.lit(0.0).alias(c) for c in money])
    frames = {
        "clientes": people,
        "fiducuenta": ledger((1, "2024-01-31"), (1, "2024-01-31"), (1, "2024-03-31"), (None, "2024-01-31"), (9, "2023-12-31")),
        "inv_virtual_cdt": ledger((2, "2024-02-29"), (2, None)),
        "invesbot": ledger(),
    }
    found = {tuple(r) for r in ops.investor_retention(frames).collect()}
    assert found == {
        ("pyme", "2024-01", "2024-01", 1, 1, 1.0), ("pyme", "2024-01", "2024-02", 1, 0, 0.0), ("pyme", "2024-01", "2024-03", 1, 1, 1.0),
        ("pyme", "2024-02", "2024-02", 1, 1, 1.0), ("pyme", "2024-02", "2024-03", 1, 0, 0.0),
    }


def test_drift_counts_grow_in_tasks_and_not_in_their_size(spark, monkeypatch):
    # Half of the values are equal, so neither the rest nor the frequent one may gather in one task.
    monkeypatch.setattr(ops, "TASK_VALUES", 500)
    tasks = []
    monkeypatch.setattr(ops, "cut_lineage", lambda df, name: tasks.append([len(part) for part in df.rdd.glom().collect()]) or df)
    rows = spark.range(4_000).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("x"))
    assert {r.distancia for r in ops.feature_drift(rows, rows, ["x"], []).collect()} == {0.0}
    assert len(tasks[0]) == 16 and sum(tasks[0]) == 2_001 and max(tasks[0]) < 250


def test_drift_by_hand(spark):
    schema = "x double, t string"
    before = spark.createDataFrame([(1.0, "a"), (2.0, None), (3.0, "a"), (4.0, "b")], schema)
    after = spark.createDataFrame([(1.00001, "a"), (3.0, "a"), (3.0, "a"), (9.0, None)], schema)
    found = {r.variable: tuple(r)[1:] for r in ops.feature_drift(before, after, ["x"], ["t"]).collect()}
    assert found["x"] == pytest.approx((0.25, 2.5, 4.0000025)) and found["t"] == (0.25, None, None)
    assert {r.distancia for r in ops.feature_drift(before.limit(0), before.limit(0), ["x"], ["t"]).collect()} == {0.0}
