"""Reference SQL (DuckDB dialect) for the deterministic steps of the model stage: the split,
class weights and the preprocessing statistics fitted on every labelled row."""

from __future__ import annotations

from propensa.plans.base_sql import LABELLED_CTES

NUMERIC_FEATURES = (
    "estimador_ingreso", "aho_n_meses", "aho_saldo_sum", "aho_saldo_avg", "aho_saldo_max",
    "aho_saldo_ahorro_sum", "aho_saldo_corriente_sum", "aho_saldo_last", "bol_n_meses",
    "bol_saldo_sum", "bol_saldo_avg", "bol_saldo_max", "bol_saldo_last",
)
CATEGORICAL_FEATURES = ("grupo_edad", "desc_genero", "desc_segmento", "desc_tipo_de_vivienda")

FEATURE_SELECTION_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{c}', 'numeric')" for c in NUMERIC_FEATURES] + [f"('{c}', 'categorical')" for c in CATEGORICAL_FEATURES]
) + ") AS t(feature, kind)"

STRATIFIED_SPLIT_SQL = f"""WITH {LABELLED_CTES},
cc AS (SELECT target_proxy, count(*) AS n FROM labelled GROUP BY 1),
tot AS (SELECT sum(n) AS total_n, CAST(ceil(0.25 * sum(n)) AS BIGINT) AS total_t FROM cc),
ex AS (
    SELECT c.target_proxy, t.total_t * c.n / t.total_n AS e, floor(t.total_t * c.n / t.total_n) AS f
    FROM cc c CROSS JOIN tot t
),
rk AS (SELECT *, row_number() OVER (ORDER BY (e - f) DESC, target_proxy) AS rr FROM ex),
quota AS (
    SELECT target_proxy,
        f + CASE WHEN rr <= (SELECT total_t FROM tot) - (SELECT sum(f) FROM ex) THEN 1 ELSE 0 END AS q
    FROM rk
),
ranked AS (
    SELECT numero_id, target_proxy,
        row_number() OVER (
            PARTITION BY target_proxy
            ORDER BY md5(concat_ws(':', '42', CAST(numero_id AS VARCHAR))), numero_id NULLS LAST) - 1 AS r
    FROM labelled
)
SELECT r.numero_id, r.target_proxy, CASE WHEN r.r < quota.q THEN 'test' ELSE 'train' END AS conjunto
FROM ranked r JOIN quota USING (target_proxy)"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {LABELLED_CTES}
SELECT target_proxy, count(*) AS filas, (SELECT count(*) FROM labelled) / (2.0 * count(*)) AS peso
FROM labelled GROUP BY target_proxy"""

MEDIAN_IMPUTE_SQL = f"WITH {LABELLED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, quantile_cont({c}, 0.5) AS mediana FROM labelled" for c in NUMERIC_FEATURES
)

STD_SCALE_SQL = f"WITH {LABELLED_CTES},\nmed AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}" for c in NUMERIC_FEATURES
) + " FROM labelled)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, CASE WHEN coalesce(stddev_pop(coalesce(CAST({c} AS DOUBLE), m_{c})), 0) = 0 THEN 1.0
    ELSE stddev_pop(coalesce(CAST({c} AS DOUBLE), m_{c})) END AS escala FROM labelled CROSS JOIN med GROUP BY m_{c}"""
    for c in NUMERIC_FEATURES
)


def _mode(c: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM labelled WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY n DESC, v LIMIT 1)"
    )


MODE_IMPUTE_SQL = f"WITH {LABELLED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_mode(c)} AS moda" for c in CATEGORICAL_FEATURES
)

ONE_HOT_ENCODE_SQL = f"WITH {LABELLED_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, v AS categoria, row_number() OVER (ORDER BY v) - 1 AS posicion
FROM (SELECT DISTINCT coalesce({c}, {_mode(c)}) AS v FROM labelled) WHERE v IS NOT NULL"""
    for c in CATEGORICAL_FEATURES
)
