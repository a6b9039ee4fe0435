"""The customer base on a small hand-made set of sources with every awkward case in it."""

from __future__ import annotations

import pytest

from propensa.config import SOURCE_SCHEMAS
from propensa.operators.base import customer_base
from propensa.sources import load_sources

BIG = 9007199254740993  # 2^53 + 1: a cast to double would corrupt it

# Customers and balances made up for the test.
ROWS = {
    "clientes": [
        (-1, "26-35", "F", "personal", None, 1000.0, 900.0, 5000.0, 1000.0, 4000.0),
        (-1, "36-45", None, "personal", "PROPIA", 1500.0, 200.0, 4000.0, 2000.0, 2000.0),
        (2, "18-25", "M", "personal", None, None, 300.0, 100.0, 500.0, -400.0),
        (BIG, "46-55", "F", "preferencial", "PROPIA", 8000.0, 3000.0, 90000.0, 0.0, 90000.0),
        (None, None, None, None, None, 100.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "estimador_ing": [(-1, 1200.0), (-1, 1400.0), (77, 999.0)],
    "aho_cte": [
        (-1, "2024-01-31", "Cuenta de ahorro", 100.0),
        (-1, "2024-02-29", "Cuenta de ahorro", 200.0),
        (-1, "2024-02-29", "CORRIENTE", 50.0),
        (-1, None, None, 900.0),
        (None, "2024-01-31", "AHORRO", 5.0),
    ],
    "bolsillos": [(2, "2024-01-31", 40.0), (2, "2024-02-29", None)],
    "fiducuenta": [(2, "2024-01-31", 0.0)],
    "inv_virtual_cdt": [(BIG, "2024-01-31", "CDT virtual", 1000.0), (BIG, "2025-01-31", "CDT", 3000.0)],
    "invesbot": [(BIG - 1, "2024-01-31", 10.0)],
}


@pytest.fixture(scope="module")
def base_rows(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    locations = {}
    for name, rows in ROWS.items():
        path = str(root / f"{name}.parquet")
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(path)
        locations[name] = path
    frames = load_sources(spark, locations, register=False)
    return {r["numero_id"]: r.asDict() for r in customer_base(frames).collect()}


def test_four_customers(base_rows):
    assert set(base_rows) == {-1, 2, BIG, None}


def test_dedup_mixes_records_and_keeps_big_ids(base_rows):
    c = base_rows[-1]
    assert c["grupo_edad"] == "36-45" and c["desc_genero"] == "F" and c["desc_tipo_de_vivienda"] == "PROPIA"
    assert c["ingreso_disponible_mensual"] == 600.0 and c["riqueza_neta"] == 3000.0
    assert c["estimador_ingreso"] == 1400.0
    assert isinstance(list(base_rows)[2], int) and BIG in base_rows


def test_savings_ledger_features(base_rows):
    c = base_rows[-1]
    assert (c["aho_n_reg"], c["aho_n_meses"]) == (4, 2)
    assert c["aho_saldo_sum"] == 1250.0 and c["aho_saldo_avg"] == 312.5 and c["aho_saldo_max"] == 900.0
    assert c["aho_saldo_ahorro_sum"] == 300.0 and c["aho_saldo_corriente_sum"] == 50.0
    assert c["aho_saldo_last"] == 200.0  # date tie goes to the larger balance; NULL date is last
    assert (c["tiene_productos_inversion"], c["tiene_productos_ahorro"]) == (0, 1)


def test_null_latest_balance_and_floors(base_rows):
    c = base_rows[2]
    assert c["total_patrimonio"] == -400.0
    assert c["ingreso_disponible_mensual"] == 0.0 and c["riqueza_neta"] == 0.0
    assert (c["bol_n_reg"], c["bol_n_meses"], c["bol_saldo_sum"], c["bol_saldo_avg"]) == (2, 2, 40.0, 40.0)
    assert c["bol_saldo_last"] == 0.0  # the latest row's balance is NULL: no fallback
    assert (c["fidu_n_reg"], c["fidu_n_meses"]) == (1, 1)
    assert (c["tiene_productos_inversion"], c["tiene_productos_ahorro"]) == (1, 1)


def test_overlapping_tokens_and_years(base_rows):
    c = base_rows[BIG]
    assert (c["cdt_n_reg"], c["cdt_n_meses"], c["cdt_saldo_sum"], c["cdt_saldo_avg"], c["cdt_saldo_max"]) == (
        2, 2, 4000.0, 2000.0, 3000.0,
    )
    assert c["cdt_only_saldo_sum"] == 4000.0 and c["inv_virtual_saldo_sum"] == 1000.0
    assert c["cdt_saldo_last"] == 3000.0
    assert c["inv_n_reg"] == 0 and c["ingreso_disponible_mensual"] == 5000.0 and c["riqueza_neta"] == 90000.0


def test_null_id_customer_matches_nothing(base_rows):
    c = base_rows[None]
    assert c["aho_n_reg"] == 0 and c["estimador_ingreso"] == 0.0
    assert c["ingreso_disponible_mensual"] == 100.0
    assert (c["tiene_productos_inversion"], c["tiene_productos_ahorro"]) == (0, 0)
