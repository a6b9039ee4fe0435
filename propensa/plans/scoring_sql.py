"""Reference SQL (DuckDB dialect) for the per-step scoring jobs and the reports on them."""

from __future__ import annotations

import re

from propensa.config import DENYLIST
from propensa.plans.base_sql import BASE_CTES, LABELLED_CTES, SCORED_COLS, SCORED_CTES

PRODUCT_USAGE_FLAGS_SQL = f"""WITH {BASE_CTES}
SELECT numero_id,
    CASE WHEN inv_n_reg > 0 THEN 1 ELSE 0 END AS usa_invesbot,
    CASE WHEN cdt_n_reg > 0 THEN 1 ELSE 0 END AS usa_cdt_o_virtual,
    CASE WHEN fidu_n_reg > 0 THEN 1 ELSE 0 END AS usa_fiducuenta
FROM base"""

INVESTMENT_TOTALS_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, inv_last, inv_hist, inv_months FROM totals"""

_QCOLS = ("ingreso_disponible_mensual", "riqueza_neta", "estimador_ingreso", "inv_last", "inv_hist")
_PROBS = ("0.70", "0.75", "0.80", "0.90", "0.95", "0.99")

EXACT_QUANTILES_SQL = f"WITH {SCORED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, CAST({p} AS DOUBLE) AS p, quantile_cont({c}, {p}) AS valor FROM totals"
    for c in _QCOLS
    for p in _PROBS
)

ATTACH_THRESHOLDS_SQL = f"""WITH {SCORED_CTES}
SELECT t.numero_id, q.q_disponible, q.q_riqueza, q.q_inv_last, q.q_estimador
FROM totals t CROSS JOIN scale_q q"""

LOG_P95_SCALE_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, l_disponible, l_riqueza, l_inv_last, l_estimador FROM comps"""

TRACTION_RATIO_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, traccion FROM comps"""

ADOPTION_SCORE_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, score_adopcion FROM scored0"""

SCORE_COMPONENTS_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, c_disponible, c_riqueza, c_inv_last, c_traccion, c_estimador, c_flag, score_adopcion
FROM scored0"""

PRIORITY_TIERS_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, score_adopcion, segmento_prioridad FROM scored"""

POTENTIAL_AMOUNT_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, monto_sin_tope FROM amount0"""

WINSORIZE_AMOUNT_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, monto_potencial_12m FROM scored"""

CONSERVATIVE_SCENARIO_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, monto_potencial_12m_conservador FROM scored"""

TIER_MIX_BY_SEGMENT_SQL = f"""WITH {SCORED_CTES},
counts AS (
    SELECT lower(trim(desc_segmento)) AS segmento, segmento_prioridad, count(*) AS clientes
    FROM scored GROUP BY 1, 2
)
SELECT segmento, segmento_prioridad, clientes,
    clientes / sum(clientes) OVER (PARTITION BY segmento) AS share
FROM counts"""

AMOUNT_BY_TIER_AND_SEGMENT_SQL = f"""WITH {SCORED_CTES}
SELECT lower(trim(desc_segmento)) AS segmento, segmento_prioridad, count(*) AS clientes,
    sum(monto_potencial_12m) AS monto_total, sum(monto_potencial_12m_conservador) AS monto_conservador_total
FROM scored GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_SCORE_SQL = f"""WITH {SCORED_CTES}
SELECT {SCORED_COLS} FROM scored
ORDER BY score_adopcion DESC, numero_id ASC NULLS LAST
LIMIT 20000"""

PRODUCT_FAMILY_MIX_SQL = f"""WITH {BASE_CTES}
SELECT CAST(aho_n_reg > 0 AS INTEGER) AS aho, CAST(bol_n_reg > 0 AS INTEGER) AS bol,
    CAST(fidu_n_reg > 0 AS INTEGER) AS fidu, CAST(cdt_n_reg > 0 AS INTEGER) AS cdt,
    CAST(inv_n_reg > 0 AS INTEGER) AS inv, count(*) AS clientes
FROM base GROUP BY 1, 2, 3, 4, 5"""

PROXY_LABEL_SQL = f"""WITH {LABELLED_CTES}
SELECT numero_id, target_proxy FROM labelled"""

ML_ADJUSTED_AMOUNT_SQL = f"""WITH {LABELLED_CTES}
SELECT numero_id,
    monto_potencial_12m * (0.35::DOUBLE + 0.65::DOUBLE * prob) AS monto_potencial_12m_ml,
    monto_potencial_12m * (0.35::DOUBLE + 0.65::DOUBLE * prob) * 0.30::DOUBLE AS monto_potencial_12m_ml_conservador
FROM labelled"""

ML_SEGMENT_SUMMARY_SQL = f"""WITH {LABELLED_CTES},
pq AS (SELECT quantile_cont(prob, 0.95) AS h, quantile_cont(prob, 0.80) AS m FROM labelled),
tiered AS (
    SELECT l.numero_id, l.prob,
        CASE WHEN l.prob >= pq.h THEN 'Alta' WHEN l.prob >= pq.m THEN 'Media' ELSE 'Baja' END AS segmento_ml,
        l.monto_potencial_12m * (0.35::DOUBLE + 0.65::DOUBLE * l.prob) * 0.30::DOUBLE AS c
    FROM labelled l CROSS JOIN pq
)
SELECT segmento_ml, count(numero_id) AS clientes, avg(prob) AS prob_promedio, sum(c) AS monto_conservador_total
FROM tiered GROUP BY segmento_ml ORDER BY segmento_ml"""

POPULATION_KPIS_SQL = f"""WITH {LABELLED_CTES}
SELECT count(*) AS clientes,
    coalesce(avg(CASE WHEN tiene_productos_inversion = 1 THEN 1.0 ELSE 0.0 END), 0.0) AS pct_inversion,
    coalesce(avg(CASE WHEN usa_invesbot = 1 THEN 1.0 ELSE 0.0 END), 0.0) AS pct_invesbot,
    coalesce(avg(CASE WHEN numero_id < 0 THEN 1.0 ELSE 0.0 END), 0.0) AS pct_ids_negativos,
    coalesce(avg(CASE WHEN target_proxy = 1 THEN 1.0 ELSE 0.0 END), 0.0) AS pct_target
FROM labelled WHERE numero_id IS NOT NULL"""

LABEL_BY_TIER_SQL = f"""WITH {LABELLED_CTES}
SELECT segmento_prioridad, count(*) AS clientes, sum(target_proxy) AS positivos,
    sum(target_proxy) / count(*) AS tasa
FROM labelled GROUP BY segmento_prioridad ORDER BY segmento_prioridad"""


def _metric_ctes(score_expr: str, name: str) -> str:
    """CTEs computing the five ranking metrics of one scorer over the labelled rows."""
    return f"""m_{name}_rows AS (SELECT target_proxy AS y, {score_expr} AS p FROM labelled),
m_{name}_s AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM m_{name}_rows GROUP BY p),
m_{name}_r AS (
    SELECT p, pos, neg,
        coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
        coalesce(sum(pos) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb
    FROM m_{name}_s
),
m_{name}_t AS (SELECT sum(pos) AS np, sum(neg) AS nn FROM m_{name}_s),
m_{name}_rank AS (
    SELECT
        CASE WHEN t.np > 0 AND t.nn > 0 THEN sum(r.pos * (r.nb + r.neg / 2.0)) / (t.np * t.nn) END AS auc_roc,
        CASE WHEN t.np > 0 THEN sum(CASE WHEN r.pos > 0 THEN r.pos * (t.np - r.pb) / (t.np + t.nn - r.pb - r.nb) ELSE 0 END) / t.np END AS auc_pr
    FROM m_{name}_r r CROSS JOIN m_{name}_t t GROUP BY t.np, t.nn
),
m_{name}_cut AS (SELECT quantile_cont(p, 0.90) AS cut FROM m_{name}_rows),
m_{name}_top AS (
    SELECT any_value(c.cut) AS cut,
        CASE WHEN count(*) FILTER (WHERE r.p >= c.cut) > 0
             THEN (count(*) FILTER (WHERE r.p >= c.cut AND r.y = 1)) / (count(*) FILTER (WHERE r.p >= c.cut)) ELSE 0.0 END
            AS precision_top10,
        CASE WHEN count(*) FILTER (WHERE r.y = 1) > 0
             THEN (count(*) FILTER (WHERE r.p >= c.cut AND r.y = 1)) / (count(*) FILTER (WHERE r.y = 1)) ELSE 0.0 END
            AS recall_top10,
        CASE WHEN 2 * count(*) FILTER (WHERE r.p >= 0.5 AND r.y = 1) + count(*) FILTER (WHERE r.p >= 0.5 AND r.y = 0)
                  + count(*) FILTER (WHERE r.p < 0.5 AND r.y = 1) > 0
             THEN 2.0 * count(*) FILTER (WHERE r.p >= 0.5 AND r.y = 1)
                  / (2 * count(*) FILTER (WHERE r.p >= 0.5 AND r.y = 1) + count(*) FILTER (WHERE r.p >= 0.5 AND r.y = 0)
                     + count(*) FILTER (WHERE r.p < 0.5 AND r.y = 1))
             ELSE 0.0 END AS f1
    FROM m_{name}_rows r CROSS JOIN m_{name}_cut c
)"""


STAND_IN_METRIC_CTES = f"{LABELLED_CTES},\n{_metric_ctes('prob', 'score')}"

ROC_AUC_SQL = f"WITH {STAND_IN_METRIC_CTES}\nSELECT auc_roc FROM m_score_rank"
AVERAGE_PRECISION_SQL = f"WITH {STAND_IN_METRIC_CTES}\nSELECT auc_pr FROM m_score_rank"
TOP_DECILE_METRICS_SQL = f"WITH {STAND_IN_METRIC_CTES}\nSELECT cut, precision_top10, recall_top10 FROM m_score_top"
F1_AT_THRESHOLD_SQL = f"WITH {STAND_IN_METRIC_CTES}\nSELECT f1 FROM m_score_top"

_L_ESTIMADOR = (
    "floor((CASE WHEN (SELECT q_estimador FROM scale_q) > 0 THEN least(ln(1.0 + greatest(estimador_ingreso, 0.0))"
    " / ln(1.0 + (SELECT q_estimador FROM scale_q)), 1.0) ELSE 0.0 END) * 1000000.0 + 0.5) / 1000000.0"
)

RANKING_COMPARISON_SQL = f"""WITH {LABELLED_CTES},
{_metric_ctes('prob', 'score')},
{_metric_ctes(_L_ESTIMADOR, 'est')}
SELECT * FROM (
    SELECT 'score' AS modelo, r.auc_roc, r.auc_pr, t.precision_top10, t.recall_top10, t.f1
    FROM m_score_rank r CROSS JOIN m_score_top t
    UNION ALL
    SELECT 'estimador' AS modelo, r.auc_roc, r.auc_pr, t.precision_top10, t.recall_top10, t.f1
    FROM m_est_rank r CROSS JOIN m_est_top t
) ORDER BY auc_roc DESC NULLS LAST, modelo"""

_BASE_NUMERIC = (
    "ingresos_mensuales", "total_egresos_mensuales", "total_activos", "total_pasivos", "total_patrimonio",
    "estimador_ingreso", "aho_n_reg", "aho_n_meses", "aho_saldo_sum", "aho_saldo_avg", "aho_saldo_max",
    "aho_saldo_ahorro_sum", "aho_saldo_corriente_sum", "aho_saldo_last", "bol_n_reg", "bol_n_meses",
    "bol_saldo_sum", "bol_saldo_avg", "bol_saldo_max", "bol_saldo_last", "fidu_n_reg", "fidu_n_meses",
    "fidu_saldo_sum", "fidu_saldo_avg", "fidu_saldo_max", "fidu_saldo_last", "cdt_n_reg", "cdt_n_meses",
    "cdt_saldo_sum", "cdt_saldo_avg", "cdt_saldo_max", "cdt_only_saldo_sum", "inv_virtual_saldo_sum",
    "cdt_saldo_last", "inv_n_reg", "inv_n_meses", "inv_saldo_sum", "inv_saldo_avg", "inv_saldo_max",
    "inv_saldo_last", "ingreso_disponible_mensual", "riqueza_neta", "tiene_productos_inversion",
    "tiene_productos_ahorro",
)


def _auc_cte(i: int, c: str) -> str:
    return f"""lk{i}_s AS (SELECT CAST({c} AS DOUBLE) AS p, sum(target_proxy) AS pos, sum(1 - target_proxy) AS neg
    FROM labelled GROUP BY 1),
lk{i} AS (
    SELECT '{c}' AS columna,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_roc
    FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
          FROM lk{i}_s)
)"""


def _leakage_sql() -> str:
    ctes = ",\n".join(_auc_cte(i, c) for i, c in enumerate(_BASE_NUMERIC))
    rows = "\nUNION ALL\n".join(
        f"SELECT columna, auc_roc, {'true' if c in DENYLIST else 'false'} AS excluida FROM lk{i}"
        for i, c in enumerate(_BASE_NUMERIC)
    )
    return f"WITH {LABELLED_CTES},\n{ctes}\n{rows}"


LEAKAGE_CHECK_SQL = _leakage_sql()

# CTE names of the scored base, renamed to build a second, earlier copy of it in one query.
_SCORED_CTE_NAMES = (
    "dedup", "est", "aho_agg", "aho_latest", "bol_agg", "bol_latest", "fidu_agg", "fidu_latest", "cdt_agg",
    "cdt_latest", "inv_agg", "inv_latest", "filled", "base", "totals", "scale_q", "comps", "weighted", "scored0",
    "amount0", "score_q", "scored",
)
_LEDGER_TABLES = ("aho_cte", "bolsillos", "fiducuenta", "inv_virtual_cdt", "invesbot")


def earlier_scored(ts: str) -> str:
    """The scored-base CTEs again under ``e_`` names, over ledger rows landed by ``ts``."""
    ctes = SCORED_CTES
    for name in _SCORED_CTE_NAMES:
        ctes = re.sub(rf"\b{name}\b", f"e_{name}", ctes)
    for t in _LEDGER_TABLES:
        ctes = re.sub(rf"FROM {t}\b", f"FROM e_{t}", ctes)
    views = ",\n".join(
        f"e_{t} AS (SELECT * FROM {t} WHERE timezone('UTC', cargado_en) <= TIMESTAMP '{ts}')" for t in _LEDGER_TABLES
    )
    return f"{views},\n{ctes}"


TIER_MIGRATION_SQL = f"""WITH {SCORED_CTES},
{earlier_scored('2025-01-10 00:00:00')}
SELECT b.segmento_prioridad AS tier_antes, a.segmento_prioridad AS tier_ahora, count(*) AS clientes
FROM e_scored b FULL OUTER JOIN scored a ON b.numero_id IS NOT DISTINCT FROM a.numero_id
GROUP BY 1, 2"""

LABEL_THRESHOLDS_SQL = f"""WITH {LABELLED_CTES}
SELECT 'inv_last' AS columna, CAST(0.70 AS DOUBLE) AS p, q_last AS valor FROM label_q
UNION ALL SELECT 'inv_hist', CAST(0.75 AS DOUBLE), q_hist FROM label_q
UNION ALL SELECT 'ingreso_disponible_mensual', CAST(0.80 AS DOUBLE), q_disp FROM label_q
UNION ALL SELECT 'riqueza_neta', CAST(0.80 AS DOUBLE), q_riq FROM label_q"""


def plain_text(c: str) -> str:
    return f"lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))"


CUBE_DIMENSIONS = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda", "segmento_prioridad")
DASHBOARD_CUBE_SQL = f"""WITH {SCORED_CTES},
plain AS (SELECT {", ".join(f"{plain_text(c)} AS {c}" for c in CUBE_DIMENSIONS[:4])}, segmento_prioridad,
    tiene_productos_inversion, score_adopcion, monto_potencial_12m, monto_potencial_12m_conservador FROM scored)
SELECT {", ".join(f"CASE WHEN grouping({c}) = 1 THEN 'TODOS' ELSE {c} END AS {c}" for c in CUBE_DIMENSIONS)},
    count(*) AS clientes, count(*) FILTER (tiene_productos_inversion = 1) AS inversionistas, avg(score_adopcion) AS score_promedio,
    sum(monto_potencial_12m) AS monto_total, sum(monto_potencial_12m_conservador) AS monto_conservador_total
FROM plain GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)})"""
