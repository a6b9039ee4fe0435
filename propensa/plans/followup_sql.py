"""Reference SQL (DuckDB dialect) for the jobs that follow up on an earlier run."""

from __future__ import annotations

from propensa.plans.base_sql import SCORED_CTES
from propensa.plans.modeling_sql import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from propensa.plans.scoring_sql import earlier_scored, plain_text

POTENTIAL_VS_CAPTURED_SQL = f"""WITH {SCORED_CTES},
{earlier_scored('2024-02-10 00:00:00')},
sums AS (
    SELECT {plain_text('b.desc_segmento')} AS segmento, b.segmento_prioridad, count(*) AS clientes,
        count(*) FILTER (b.tiene_productos_inversion = 0) AS sin_inversion,
        count(*) FILTER (b.tiene_productos_inversion = 0 AND a.tiene_productos_inversion = 1) AS nuevos,
        sum(b.monto_potencial_12m) AS monto_estimado, sum(a.inv_last - b.inv_last) AS monto_captado
    FROM e_scored b JOIN scored a ON b.numero_id IS NOT DISTINCT FROM a.numero_id GROUP BY 1, 2
)
SELECT segmento, segmento_prioridad, clientes, sin_inversion, nuevos, nuevos / nullif(sin_inversion, 0) AS tasa_adopcion,
    monto_estimado, monto_captado, monto_captado / nullif(monto_estimado, 0) AS cumplimiento
FROM sums"""

WEIGHTS = {"c_disponible": 0.28, "c_riqueza": 0.24, "c_inv_last": 0.18, "c_traccion": 0.12, "c_estimador": 0.10, "c_flag": 0.08}


def _without(component: str) -> str:
    rest = " + ".join(c for c in WEIGHTS if c != component)
    return f"""SELECT '{component}' AS componente, {WEIGHTS[component]}::DOUBLE AS peso,
    count(*) FILTER (tier = 'Alta' AND reduced = 'Alta') AS siguen, count(*) FILTER (tier = 'Alta' AND reduced <> 'Alta') AS salen,
    count(*) FILTER (tier <> 'Alta' AND reduced = 'Alta') AS entran, count(*) FILTER (tier <> reduced) AS cambian
FROM (
    SELECT segmento_prioridad AS tier, CASE WHEN s >= quantile_cont(s, 0.95) OVER () THEN 'Alta' WHEN s >= quantile_cont(s, 0.80) OVER () THEN 'Media' ELSE 'Baja' END AS reduced
    FROM (SELECT segmento_prioridad, least(greatest({rest}, 0.0), 1.0) AS s FROM scored)
)"""


WEIGHT_SENSITIVITY_SQL = f"WITH {SCORED_CTES}\n" + "\nUNION ALL\n".join(map(_without, WEIGHTS))

INVESTOR_RETENTION_SQL = f"""WITH segments AS (
    SELECT numero_id, {plain_text('max(desc_segmento)')} AS segmento FROM clientes WHERE numero_id IS NOT NULL GROUP BY numero_id
),
active AS (
    SELECT DISTINCT segmento, numero_id, substr(fecha, 1, 7) AS mes
    FROM (SELECT numero_id, fecha FROM fiducuenta UNION ALL SELECT numero_id, fecha FROM inv_virtual_cdt UNION ALL SELECT numero_id, fecha FROM invesbot)
    JOIN segments USING (numero_id) WHERE fecha IS NOT NULL
),
first AS (SELECT segmento, numero_id, min(mes) AS cohorte FROM active GROUP BY ALL),
grid AS (
    SELECT segmento, cohorte, mes, clientes FROM (SELECT segmento, cohorte, count(*) AS clientes FROM first GROUP BY ALL)
    JOIN (SELECT DISTINCT mes FROM active) ON mes >= cohorte
)
SELECT g.segmento, g.cohorte, g.mes, g.clientes, count(a.numero_id) AS activos, count(a.numero_id) / g.clientes AS retencion
FROM grid g LEFT JOIN (SELECT f.segmento, f.cohorte, a.mes, a.numero_id FROM first f JOIN active a USING (numero_id)) a
    ON g.segmento IS NOT DISTINCT FROM a.segmento AND g.cohorte = a.cohorte AND g.mes = a.mes
GROUP BY 1, 2, 3, 4"""


def _moved_number(c: str) -> str:
    return f"""SELECT '{c}' AS variable, max(abs(b / sum_b - a / sum_a)) AS distancia,
    (SELECT avg({c}) FROM e_scored) AS media_antes, (SELECT avg({c}) FROM scored) AS media_ahora
FROM (
    SELECT sum(b) OVER (ORDER BY v) AS b, sum(a) OVER (ORDER BY v) AS a, sum(b) OVER () AS sum_b, sum(a) OVER () AS sum_a
    FROM (
        SELECT floor(v * 10000.0 + 0.5) AS v, sum(b) AS b, sum(a) AS a
        FROM (SELECT {c}::DOUBLE AS v, 1 AS b, 0 AS a FROM e_scored UNION ALL SELECT {c}::DOUBLE, 0, 1 FROM scored) GROUP BY 1
    )
)"""


def _moved_text(c: str) -> str:
    return f"""SELECT '{c}', sum(abs(b / (SELECT count(*) FROM e_scored) - a / (SELECT count(*) FROM scored))) / 2, NULL, NULL
FROM (SELECT v, sum(b) AS b, sum(a) AS a FROM (SELECT {c} AS v, 1 AS b, 0 AS a FROM e_scored UNION ALL SELECT {c}, 0, 1 FROM scored) GROUP BY v)"""


FEATURE_DRIFT_SQL = f"WITH {SCORED_CTES},\n{earlier_scored('2025-01-10 00:00:00')}\n" + "\nUNION ALL\n".join(
    [*map(_moved_number, [*NUMERIC_FEATURES, "score_adopcion"]), *map(_moved_text, CATEGORICAL_FEATURES)]
)

PILOT_PAIRS_SQL = f"""WITH {SCORED_CTES}
SELECT numero_id, segmento, CAST(ceil(row_number() OVER (PARTITION BY segmento ORDER BY s DESC, numero_id) / 2) AS BIGINT) AS par
FROM (SELECT numero_id, {plain_text('desc_segmento')} AS segmento, floor(score_adopcion * 1000000.0 + 0.5) / 1000000.0 AS s FROM scored WHERE numero_id IS NOT NULL)"""
