"""Reference SQL (DuckDB dialect) for the source-level jobs: opening counts, per-ledger
features, data-quality reports and the as-of base."""

from __future__ import annotations

from propensa.plans.base_sql import CDT_TOKENS, AHO_TOKENS, DEDUP_CTE, _BASE_COLS, BASE_CTES

LEDGERS = ("aho_cte", "bolsillos", "fiducuenta", "inv_virtual_cdt", "invesbot")
WITH_PRODUCT = {"aho_cte": AHO_TOKENS, "inv_virtual_cdt": CDT_TOKENS}
SOURCES = ("clientes", "estimador_ing") + LEDGERS

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS fuente, count(*) AS filas FROM {t}" for t in SOURCES)

CUSTOMER_DEDUP_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"
INCOME_ESTIMATE_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM est"


def _stacked(with_loaded: bool = False) -> str:
    parts = []
    for t in LEDGERS:
        prod = "producto" if t in WITH_PRODUCT else "CAST(NULL AS VARCHAR)"
        extra = ", cargado_en" if with_loaded else ""
        parts.append(f"SELECT '{t}' AS ledger, numero_id, fecha, {prod} AS producto, saldo{extra} FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _rollup(t: str) -> str:
    tokens = WITH_PRODUCT.get(t, ())
    subs = []
    for i in range(2):
        if i < len(tokens):
            tok = tokens[i][1]
            subs.append(f"coalesce(sum(CASE WHEN upper(producto) LIKE '%{tok}%' THEN saldo ELSE 0.0 END), 0.0)")
        else:
            subs.append("CAST(NULL AS DOUBLE)")
    return f"""SELECT '{t}' AS ledger, a.numero_id, a.n_reg, a.n_meses, a.saldo_sum, a.saldo_avg, a.saldo_max,
    l.saldo_last, a.sub1_saldo_sum, a.sub2_saldo_sum
FROM (
    SELECT numero_id, count(*) AS n_reg, count(DISTINCT substr(fecha, 1, 7)) AS n_meses,
        sum(saldo) AS saldo_sum, avg(saldo) AS saldo_avg, max(saldo) AS saldo_max,
        {subs[0]} AS sub1_saldo_sum, {subs[1]} AS sub2_saldo_sum
    FROM {t} GROUP BY numero_id
) a
JOIN (
    SELECT numero_id, saldo AS saldo_last FROM (
        SELECT numero_id, saldo, row_number() OVER (
            PARTITION BY numero_id ORDER BY fecha DESC NULLS LAST, saldo DESC NULLS LAST) AS rn
        FROM {t}) WHERE rn = 1
) l ON a.numero_id IS NOT DISTINCT FROM l.numero_id"""


ROLLUPS_CTE = "rollups AS (\n" + "\nUNION ALL\n".join(_rollup(t) for t in LEDGERS) + "\n)"

LEDGER_FEATURE_ROLLUP_SQL = f"WITH {ROLLUPS_CTE}\nSELECT * FROM rollups"
BALANCE_PROFILE_SQL = f"WITH {ROLLUPS_CTE}\nSELECT ledger, numero_id, n_reg, saldo_sum, saldo_avg, saldo_max FROM rollups"
ACTIVE_MONTHS_SQL = f"WITH {ROLLUPS_CTE}\nSELECT ledger, numero_id, n_meses FROM rollups"
LATEST_BALANCE_SQL = f"WITH {ROLLUPS_CTE}\nSELECT ledger, numero_id, saldo_last FROM rollups"
SUBPRODUCT_BALANCES_SQL = f"WITH {ROLLUPS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT ledger, numero_id, '{tok}' AS token, sub{i + 1}_saldo_sum AS saldo_sum FROM rollups WHERE ledger = '{t}'"
    for t, toks in WITH_PRODUCT.items()
    for i, (_, tok) in enumerate(toks)
)

ORPHAN_LEDGER_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS fuente, numero_id, count(*) AS filas FROM {t}
WHERE numero_id IS NOT NULL AND numero_id NOT IN (SELECT numero_id FROM clientes WHERE numero_id IS NOT NULL)
GROUP BY numero_id"""
    for t in ("estimador_ing",) + LEDGERS
)

DUPLICATE_CUSTOMER_RECORDS_SQL = """SELECT numero_id, sum(n) AS registros, count(*) AS distintos, count(*) > 1 AS conflicto
FROM (
    SELECT numero_id, grupo_edad, desc_genero, desc_segmento, desc_tipo_de_vivienda, ingresos_mensuales,
        total_egresos_mensuales, total_activos, total_pasivos, total_patrimonio, count(*) AS n
    FROM clientes WHERE numero_id IS NOT NULL GROUP BY ALL
) GROUP BY numero_id HAVING sum(n) >= 2"""

LAST_DATE_CONFLICTS_SQL = f"""WITH stacked AS ({_stacked()}),
known AS (SELECT * FROM stacked WHERE numero_id IS NOT NULL AND fecha IS NOT NULL),
last AS (SELECT ledger, numero_id, max(fecha) AS fecha FROM known GROUP BY 1, 2)
SELECT k.ledger, k.numero_id, k.fecha, count(*) AS filas, count(DISTINCT coalesce(CAST(k.saldo AS VARCHAR), '<null>')) AS saldos_distintos
FROM known k JOIN last l ON k.ledger = l.ledger AND k.numero_id = l.numero_id AND k.fecha = l.fecha
GROUP BY 1, 2, 3 HAVING count(DISTINCT coalesce(CAST(k.saldo AS VARCHAR), '<null>')) >= 2"""


def _repeated(t: str) -> str:
    key = "numero_id, fecha, producto" if t in WITH_PRODUCT else "numero_id, fecha"
    cols_no_load = "numero_id, fecha, producto, saldo" if t in WITH_PRODUCT else "numero_id, fecha, saldo"
    return f"""SELECT '{t}' AS ledger, (SELECT count(*) FROM {t}) AS filas,
    (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS copias_exactas,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) - (SELECT count(*) FROM (SELECT DISTINCT {cols_no_load} FROM {t}))
        AS copias_reenviadas,
    (SELECT count(*) FROM (SELECT {key} FROM {t} WHERE saldo IS NOT NULL GROUP BY ALL HAVING count(DISTINCT saldo) >= 2))
        AS claves_restatadas"""


LEDGER_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(_repeated(t) for t in LEDGERS)

_DEADLINE = "(CAST(substr(fecha, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 30 DAY)"

LATE_LEDGER_ROWS_SQL = f"""WITH stacked AS ({_stacked(True)})
SELECT ledger, substr(fecha, 1, 7) AS mes, count(*) AS filas,
    count(*) FILTER (WHERE fecha IS NOT NULL AND timezone('UTC', cargado_en) > {_DEADLINE}) AS tardias
FROM stacked GROUP BY 1, 2"""

MONTHLY_LEDGER_TOTALS_SQL = f"""WITH stacked AS ({_stacked()})
SELECT ledger, substr(fecha, 1, 7) AS mes, count(*) AS filas, count(DISTINCT numero_id) AS clientes, sum(saldo) AS saldo_total
FROM stacked GROUP BY 1, 2"""

_BAL_PROBS = ("0.50", "0.70", "0.80", "0.90", "0.95", "0.99")

LEDGER_BALANCE_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS ledger, CAST({p} AS DOUBLE) AS p, quantile_cont(saldo, {p}) AS valor FROM {t}"
    for t in LEDGERS
    for p in _BAL_PROBS
)


def _as_of_base(ts: str) -> str:
    """The base CTEs with every ledger name bound to its rows landed by ``ts``."""
    ctes = BASE_CTES
    for t in LEDGERS:
        ctes = ctes.replace(f"FROM {t} GROUP BY", f"FROM {t}_asof GROUP BY").replace(f"FROM {t})", f"FROM {t}_asof)")
    views = ",\n".join(
        f"{t}_asof AS (SELECT * FROM {t} WHERE timezone('UTC', cargado_en) <= TIMESTAMP '{ts}')" for t in LEDGERS
    )
    return f"{views},\n{ctes}"


CUSTOMER_BASE_AS_OF_SQL = f"WITH {_as_of_base('2025-02-10 00:00:00')}\nSELECT {_BASE_COLS} FROM base"

SOURCE_COLUMNS = {
    "clientes": (
        "numero_id", "grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda", "ingresos_mensuales",
        "total_egresos_mensuales", "total_activos", "total_pasivos", "total_patrimonio",
    ),
    "estimador_ing": ("numero_id", "estimador_ingreso"),
    "aho_cte": ("numero_id", "fecha", "producto", "saldo", "cargado_en"),
    "bolsillos": ("numero_id", "fecha", "saldo", "cargado_en"),
    "fiducuenta": ("numero_id", "fecha", "saldo", "cargado_en"),
    "inv_virtual_cdt": ("numero_id", "fecha", "producto", "saldo", "cargado_en"),
    "invesbot": ("numero_id", "fecha", "saldo", "cargado_en"),
}

SOURCE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS fuente, '{c}' AS columna, count(*) AS filas, count(*) - count({c}) AS nulos, "
    f"count(DISTINCT {c}) AS distintos FROM {t}"
    for t, cols in SOURCE_COLUMNS.items()
    for c in cols
)
