"""Reports and labels on a few made-up rows, with the expected results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensa.config import LEDGERS
from propensa.operators import customers, labels, ledgers, quality, reports

SAVINGS = next(spec for spec in LEDGERS if spec.source == "aho_cte")


def rows_of(frame) -> set[tuple]:
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def savings(spark):
    """One exact copy, one copy sent again, one restated balance, and a NULL balance on the last date."""
    rows = [
        "(1L, '2024-01-31', 'Cuenta de Ahorros', 5.0D, timestamp_ntz'2024-02-01 00:00:00')",
        "(1L, '2024-01-31', 'Cuenta de Ahorros', 5.0D, timestamp_ntz'2024-02-01 00:00:00')",
        "(1L, '2024-01-31', 'Cuenta de Ahorros', 5.0D, timestamp_ntz'2024-02-09 00:00:00')",
        "(1L, '2024-01-31', 'Cuenta de Ahorros', 7.0D, timestamp_ntz'2024-02-09 00:00:00')",
        "(2L, '2024-02-29', 'Ahorro corriente', NULL, timestamp_ntz'2024-03-01 00:00:00')",
        "(2L, '2024-02-29', 'Ahorro corriente', 3.0D, timestamp_ntz'2024-03-01 00:00:00')",
        "(NULL, NULL, NULL, 9.0D, timestamp_ntz'2024-03-01 00:00:00')",
    ]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(numero_id, fecha, producto, saldo, cargado_en)")


def test_repeated_rows(spark, savings):
    found = quality.ledger_repeated_rows({"aho_cte": savings}, [SAVINGS])
    assert rows_of(found) == {("aho_cte", 7, 1, 1, 1)}
    assert rows_of(quality.ledger_repeated_rows({"aho_cte": savings.limit(0)}, [SAVINGS])) == {("aho_cte", 0, 0, 0, 0)}


def test_last_date_conflicts(savings):
    found = quality.last_date_conflicts(savings.withColumn("ledger", F.lit("aho_cte")))
    assert rows_of(found) == {("aho_cte", 1, "2024-01-31", 4, 2), ("aho_cte", 2, "2024-02-29", 2, 2)}


def test_token_sums(savings):
    found = ledgers.subproduct_balances({"aho_cte": savings}, [SAVINGS])
    assert rows_of(found) == {
        ("aho_cte", 1, "AHORRO", 22.0), ("aho_cte", 1, "CORRIENTE", 0.0), ("aho_cte", 2, "AHORRO", 3.0),
        ("aho_cte", 2, "CORRIENTE", 3.0), ("aho_cte", None, "AHORRO", 0.0), ("aho_cte", None, "CORRIENTE", 0.0),
    }


def test_orphans_and_duplicates(spark, savings):
    people = spark.createDataFrame([(2, "a"), (2, "b"), (3, "a"), (3, "a"), (4, None), (None, "a"), (None, "a")], "numero_id long, desc_genero string")
    people = people.select("*", *[F.lit(None).cast("string").alias(c) for c in customers.CUSTOMER_ATTRIBUTES if c != "desc_genero"])
    assert rows_of(customers.duplicate_customer_records(people)) == {(2, 2, 2, True), (3, 2, 1, False)}
    estimates = spark.createDataFrame([(8, 1.0), (None, 1.0)], "numero_id long, estimador_ingreso double")
    found = quality.orphan_ids({"clientes": people, "estimador_ing": estimates, "aho_cte": savings}, [SAVINGS])
    assert rows_of(found) == {("aho_cte", 1, 4), ("estimador_ing", 8, 1)}


def test_tier_reports(spark):
    rows = [(1, "Alta", "Alta", 1, 0.9, 6.0), (2, "Alta", "Baja", 0, 0.1, 1.0), (None, "Baja", "Baja", 0, 0.3, 2.0)]
    run = spark.createDataFrame(rows, "numero_id long, segmento_prioridad string, segmento_ml string, target_proxy int, prob_ml_adopcion double, monto_potencial_12m_ml_conservador double")
    assert rows_of(reports.tier_agreement(run)) == {("Alta", "Alta", 1), ("Alta", "Baja", 1), ("Baja", "Baja", 1)}
    assert rows_of(reports.label_by_tier(run)) == {("Alta", 2, 1, 0.5), ("Baja", 1, 0, 0.0)}
    # The customer without an id adds to means and amounts, but isn't counted.
    assert rows_of(reports.ml_segment_summary(run)) == {("Alta", 1, 0.9, 6.0), ("Baja", 1, 0.2, 3.0)}
    later = spark.createDataFrame([(1, "Media"), (2, "Alta"), (None, "Baja")], "numero_id long, segmento_prioridad string")
    assert rows_of(reports.tier_migration(run, later)) == {("Alta", "Media", 1), ("Alta", "Alta", 1), ("Baja", "Baja", 1)}


def test_population_figures(spark):
    rows = [(1, 1, 1, 1), (-2, 0, 0, 0), (3, 1, 0, 0), (4, 0, 0, 0), (None, 1, 1, 1)]
    found = reports.population_kpis(spark.createDataFrame(rows, "numero_id long, tiene_productos_inversion int, usa_invesbot int, target_proxy int"))
    assert rows_of(found) == {(4, 0.5, 0.25, 0.25, 0.25)}
    assert found.columns == ["clientes", "pct_inversion", "pct_invesbot", "pct_ids_negativos", "pct_target"]


def test_label_at_each_threshold(spark):
    """Thresholds are 100 (latest balance), 200 (history), 50 (income) and 500 (wealth)."""
    stats = labels.LabelStats(100.0, 200.0, 50.0, 500.0)
    cases = {  # investor, saver, income, wealth, latest balance, history, months
        "six months": (1, 0, 1.0, 0.0, 0.0, 0.0, 6), "five months": (1, 0, 1.0, 0.0, 0.0, 0.0, 5),
        "balance at the cut": (1, 0, 1.0, 0.0, 100.0, 0.0, 0), "balance below": (1, 0, 1.0, 0.0, 99.9, 0.0, 0),
        "history at the cut": (1, 0, 1.0, 0.0, 0.0, 200.0, 0), "history below": (1, 0, 1.0, 0.0, 0.0, 199.9, 0),
        "investor without income": (1, 1, 0.0, 900.0, 900.0, 900.0, 9),
        "saver at both cuts": (0, 1, 50.0, 500.0, 0.0, 0.0, 0), "income below": (0, 1, 49.9, 500.0, 0.0, 0.0, 0),
        "wealth below": (0, 1, 50.0, 499.9, 0.0, 0.0, 0), "no savings": (0, 0, 50.0, 500.0, 0.0, 0.0, 0), "rich investor without traction": (1, 1, 90.0, 900.0, 0.0, 0.0, 0),
    }
    names = "name string, tiene_productos_inversion int, tiene_productos_ahorro int, ingreso_disponible_mensual double, riqueza_neta double, fidu_saldo_last double, fidu_saldo_sum double, fidu_n_meses int"
    rows = spark.createDataFrame([(name, *values) for name, values in cases.items()], names)
    nothing = {f"{ledger}_{measure}": F.lit(None).cast("double") for ledger in ("cdt", "inv") for measure in ("saldo_last", "saldo_sum", "n_meses")}
    labelled = rows.withColumns(nothing).select("name", labels.proxy_label(stats).alias("label"))
    assert {r["name"] for r in labelled.where("label = 1").collect()} == {"six months", "balance at the cut", "history at the cut", "saver at both cuts"}


def test_product_mix_and_amounts(spark):
    held = spark.createDataFrame([(1, 0, 0, 2, None), (3, 0, 0, 1, 0), (0, 0, 0, 0, 0)], "aho_n_reg int, bol_n_reg int, fidu_n_reg int, cdt_n_reg int, inv_n_reg int")
    assert rows_of(reports.product_family_mix(held)) == {(1, 0, 0, 1, 0, 2), (0, 0, 0, 0, 0, 1)}
    scored = spark.createDataFrame([("Pyme ", "Alta", 10.0, 3.0), ("pyme", "Alta", 20.0, 6.0), (None, "Baja", 1.0, 0.3)], "desc_segmento string, segmento_prioridad string, monto_potencial_12m double, monto_potencial_12m_conservador double")
    assert rows_of(reports.amount_by_tier_and_segment(scored)) == {("pyme", "Alta", 2, 30.0, 9.0), (None, "Baja", 1, 1.0, 0.3)}


def test_tasks_of_ledger_checks_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    rows = spark.range(1_000).withColumn("key", F.col("id") % 50)
    spread = quality.spread(rows, 1_000, "key")
    assert spread.rdd.getNumPartitions() == 10
    assert spread.select("key", F.spark_partition_id()).distinct().count() == 50
    assert quality.spread(rows.limit(0), 0, "key").isEmpty()
