"""Reference SQL (DuckDB dialect) for the base-building and scoring jobs.

Each constant is a complete query over the seven sources registered as views under their own
names. Tests run them in DuckDB and compare with the Spark jobs. Money is cast to DOUBLE
explicitly because DuckDB reads decimal literals as DECIMAL.
"""

from __future__ import annotations


def _ledger_agg(source: str, prefix: str, tokens: tuple[tuple[str, str], ...] = ()) -> str:
    subs = "".join(
        f",\n        coalesce(sum(CASE WHEN upper(producto) LIKE '%{tok}%' THEN saldo ELSE 0.0 END), 0.0) AS {name}"
        for name, tok in tokens
    )
    return f"""{prefix}_agg AS (
    SELECT numero_id,
        count(*) AS {prefix}_n_reg,
        count(DISTINCT substr(fecha, 1, 7)) AS {prefix}_n_meses,
        sum(saldo) AS {prefix}_saldo_sum,
        avg(saldo) AS {prefix}_saldo_avg,
        max(saldo) AS {prefix}_saldo_max{subs}
    FROM {source} GROUP BY numero_id
),
{prefix}_latest AS (
    SELECT numero_id, saldo AS {prefix}_saldo_last FROM (
        SELECT numero_id, saldo, row_number() OVER (
            PARTITION BY numero_id ORDER BY fecha DESC NULLS LAST, saldo DESC NULLS LAST) AS rn
        FROM {source}) WHERE rn = 1
)"""


AHO_TOKENS = (("aho_saldo_ahorro_sum", "AHORRO"), ("aho_saldo_corriente_sum", "CORRIENTE"))
CDT_TOKENS = (("cdt_only_saldo_sum", "CDT"), ("inv_virtual_saldo_sum", "VIRTUAL"))

LEDGER_CTES = ",\n".join(
    [
        _ledger_agg("aho_cte", "aho", AHO_TOKENS),
        _ledger_agg("bolsillos", "bol"),
        _ledger_agg("fiducuenta", "fidu"),
        _ledger_agg("inv_virtual_cdt", "cdt", CDT_TOKENS),
        _ledger_agg("invesbot", "inv"),
    ]
)

DEDUP_CTE = """dedup AS (
    SELECT numero_id,
        max(grupo_edad) AS grupo_edad, max(desc_genero) AS desc_genero,
        max(desc_segmento) AS desc_segmento, max(desc_tipo_de_vivienda) AS desc_tipo_de_vivienda,
        max(ingresos_mensuales) AS ingresos_mensuales,
        max(total_egresos_mensuales) AS total_egresos_mensuales,
        max(total_activos) AS total_activos, max(total_pasivos) AS total_pasivos,
        max(total_patrimonio) AS total_patrimonio
    FROM clientes GROUP BY numero_id
),
est AS (SELECT numero_id, max(estimador_ingreso) AS estimador_ingreso FROM estimador_ing GROUP BY numero_id)"""

_LEDGER_COLS = {
    "aho": ["n_reg", "n_meses", "saldo_sum", "saldo_avg", "saldo_max", "@aho_saldo_ahorro_sum", "@aho_saldo_corriente_sum", "saldo_last"],
    "bol": ["n_reg", "n_meses", "saldo_sum", "saldo_avg", "saldo_max", "saldo_last"],
    "fidu": ["n_reg", "n_meses", "saldo_sum", "saldo_avg", "saldo_max", "saldo_last"],
    "cdt": ["n_reg", "n_meses", "saldo_sum", "saldo_avg", "saldo_max", "@cdt_only_saldo_sum", "@inv_virtual_saldo_sum", "saldo_last"],
    "inv": ["n_reg", "n_meses", "saldo_sum", "saldo_avg", "saldo_max", "saldo_last"],
}


def _col(prefix: str, c: str) -> str:
    return c[1:] if c.startswith("@") else f"{prefix}_{c}"


def _joined_select(fill: bool) -> str:
    def f(expr: str, name: str, zero: str) -> str:
        return f"coalesce({expr}, {zero}) AS {name}" if fill else f"{expr} AS {name}"

    parts = [
        "d.numero_id",
        "d.grupo_edad",
        "d.desc_genero",
        "d.desc_segmento",
        "d.desc_tipo_de_vivienda",
    ]
    for m in ("ingresos_mensuales", "total_egresos_mensuales", "total_activos", "total_pasivos", "total_patrimonio"):
        parts.append(f(f"d.{m}", m, "0.0"))
    parts.append(f("est.estimador_ingreso", "estimador_ingreso", "0.0"))
    for p, cols in _LEDGER_COLS.items():
        for c in cols:
            name = _col(p, c)
            src = f"{p}_latest" if c == "saldo_last" else f"{p}_agg"
            zero = "0::BIGINT" if c in ("n_reg", "n_meses") else "0.0"
            parts.append(f(f"{src}.{name}", name, zero))
    joins = "\n".join(
        f"    LEFT JOIN {p}_agg ON d.numero_id = {p}_agg.numero_id\n    LEFT JOIN {p}_latest ON d.numero_id = {p}_latest.numero_id"
        for p in _LEDGER_COLS
    )
    return (
        "SELECT " + ",\n    ".join(parts) + "\nFROM dedup d\n    LEFT JOIN est ON d.numero_id = est.numero_id\n" + joins
    )


JOINED_CTES = f"{DEDUP_CTE},\n{LEDGER_CTES}"

CUSTOMER_FEATURE_JOIN_SQL = f"WITH {JOINED_CTES}\n{_joined_select(fill=False)}"
ZERO_FILL_SQL = f"WITH {JOINED_CTES}\n{_joined_select(fill=True)}"

BASE_CTES = f"""{JOINED_CTES},
filled AS (
{_joined_select(fill=True)}
),
base AS (
    SELECT *,
        greatest(ingresos_mensuales - total_egresos_mensuales, 0.0) AS ingreso_disponible_mensual,
        greatest(total_activos - total_pasivos, 0.0) AS riqueza_neta,
        CASE WHEN fidu_n_reg + cdt_n_reg + inv_n_reg > 0 THEN 1 ELSE 0 END AS tiene_productos_inversion,
        CASE WHEN aho_n_reg + bol_n_reg > 0 THEN 1 ELSE 0 END AS tiene_productos_ahorro
    FROM filled
)"""

CUSTOMER_BASE_SQL = f"WITH {BASE_CTES}\nSELECT * FROM base"

FINANCIAL_CAPACITY_SQL = (
    f"WITH {BASE_CTES}\nSELECT numero_id, ingreso_disponible_mensual, riqueza_neta FROM base"
)
HOLDING_FLAGS_SQL = (
    f"WITH {BASE_CTES}\nSELECT numero_id, tiene_productos_inversion, tiene_productos_ahorro FROM base"
)


def _scaled(x: str, q: str) -> str:
    return f"CASE WHEN {q} > 0 THEN least(ln(1.0 + greatest({x}, 0.0)) / ln(1.0 + {q}), 1.0) ELSE 0.0 END"


SCORED_CTES = f"""{BASE_CTES},
totals AS (
    SELECT *,
        fidu_saldo_last + cdt_saldo_last + inv_saldo_last AS inv_last,
        fidu_saldo_sum + cdt_saldo_sum + inv_saldo_sum AS inv_hist,
        CAST(fidu_n_meses + cdt_n_meses + inv_n_meses AS DOUBLE) AS inv_months
    FROM base
),
scale_q AS (
    SELECT
        quantile_cont(greatest(ingreso_disponible_mensual, 0.0), 0.95) AS q_disponible,
        quantile_cont(greatest(riqueza_neta, 0.0), 0.95) AS q_riqueza,
        quantile_cont(greatest(inv_last, 0.0), 0.95) AS q_inv_last,
        quantile_cont(greatest(estimador_ingreso, 0.0), 0.95) AS q_estimador
    FROM totals
),
comps AS (
    SELECT t.*,
        {_scaled("t.ingreso_disponible_mensual", "q.q_disponible")} AS l_disponible,
        {_scaled("t.riqueza_neta", "q.q_riqueza")} AS l_riqueza,
        {_scaled("t.inv_last", "q.q_inv_last")} AS l_inv_last,
        {_scaled("t.estimador_ingreso", "q.q_estimador")} AS l_estimador,
        least(greatest(t.inv_months / 13.0, 0.0), 1.0) AS traccion
    FROM totals t CROSS JOIN scale_q q
),
weighted AS (
    SELECT *,
        l_disponible * 0.28::DOUBLE AS c_disponible,
        l_riqueza * 0.24::DOUBLE AS c_riqueza,
        l_inv_last * 0.18::DOUBLE AS c_inv_last,
        traccion * 0.12::DOUBLE AS c_traccion,
        l_estimador * 0.10::DOUBLE AS c_estimador,
        CAST(tiene_productos_inversion AS DOUBLE) * 0.08::DOUBLE AS c_flag
    FROM comps
),
scored0 AS (
    SELECT *,
        least(greatest(c_disponible + c_riqueza + c_inv_last + c_traccion + c_estimador + c_flag, 0.0), 1.0)
            AS score_adopcion
    FROM weighted
),
amount0 AS (
    SELECT *,
        (greatest(ingreso_disponible_mensual, 0.0) * 12.0::DOUBLE * 0.15::DOUBLE
         + greatest(riqueza_neta, 0.0) * 0.015::DOUBLE
         + greatest(inv_last, 0.0) * 0.06::DOUBLE) * (0.40::DOUBLE + 0.60::DOUBLE * score_adopcion) AS monto_sin_tope
    FROM scored0
),
score_q AS (
    SELECT quantile_cont(score_adopcion, 0.95) AS q95, quantile_cont(score_adopcion, 0.80) AS q80,
        quantile_cont(monto_sin_tope, 0.99) AS q99
    FROM amount0
),
scored AS (
    SELECT a.*,
        CASE WHEN a.score_adopcion >= q.q95 THEN 'Alta'
             WHEN a.score_adopcion >= q.q80 THEN 'Media' ELSE 'Baja' END AS segmento_prioridad,
        CASE WHEN a.monto_sin_tope > q.q99 THEN q.q99 ELSE a.monto_sin_tope END AS monto_potencial_12m,
        (CASE WHEN a.monto_sin_tope > q.q99 THEN q.q99 ELSE a.monto_sin_tope END) * 0.30::DOUBLE
            AS monto_potencial_12m_conservador,
        CASE WHEN a.inv_n_reg > 0 THEN 1 ELSE 0 END AS usa_invesbot,
        CASE WHEN a.cdt_n_reg > 0 THEN 1 ELSE 0 END AS usa_cdt_o_virtual,
        CASE WHEN a.fidu_n_reg > 0 THEN 1 ELSE 0 END AS usa_fiducuenta
    FROM amount0 a CROSS JOIN score_q q
)"""

_BASE_COLS = (
    "numero_id, grupo_edad, desc_genero, desc_segmento, desc_tipo_de_vivienda, ingresos_mensuales, "
    "total_egresos_mensuales, total_activos, total_pasivos, total_patrimonio, estimador_ingreso, "
    "aho_n_reg, aho_n_meses, aho_saldo_sum, aho_saldo_avg, aho_saldo_max, aho_saldo_ahorro_sum, "
    "aho_saldo_corriente_sum, aho_saldo_last, bol_n_reg, bol_n_meses, bol_saldo_sum, bol_saldo_avg, "
    "bol_saldo_max, bol_saldo_last, fidu_n_reg, fidu_n_meses, fidu_saldo_sum, fidu_saldo_avg, "
    "fidu_saldo_max, fidu_saldo_last, cdt_n_reg, cdt_n_meses, cdt_saldo_sum, cdt_saldo_avg, "
    "cdt_saldo_max, cdt_only_saldo_sum, inv_virtual_saldo_sum, cdt_saldo_last, inv_n_reg, "
    "inv_n_meses, inv_saldo_sum, inv_saldo_avg, inv_saldo_max, inv_saldo_last, "
    "ingreso_disponible_mensual, riqueza_neta, tiene_productos_inversion, tiene_productos_ahorro"
)
SCORED_COLS = (
    _BASE_COLS
    + ", score_adopcion, segmento_prioridad, monto_potencial_12m, monto_potencial_12m_conservador, "
    "usa_invesbot, usa_cdt_o_virtual, usa_fiducuenta"
)

SCORED_BASE_SQL = f"WITH {SCORED_CTES}\nSELECT {SCORED_COLS} FROM scored"

SEGMENT_SUMMARY_SQL = f"""WITH {SCORED_CTES}
SELECT segmento_prioridad, count(numero_id) AS clientes, avg(score_adopcion) AS score_promedio,
    sum(monto_potencial_12m) AS monto_total, sum(monto_potencial_12m_conservador) AS monto_conservador_total
FROM scored GROUP BY segmento_prioridad ORDER BY segmento_prioridad"""

# The proxy label over the scored rows: quantiles over every row, before any split.
LABELLED_CTES = f"""{SCORED_CTES},
label_q AS (
    SELECT quantile_cont(inv_last, 0.70) AS q_last, quantile_cont(inv_hist, 0.75) AS q_hist,
        quantile_cont(ingreso_disponible_mensual, 0.80) AS q_disp, quantile_cont(riqueza_neta, 0.80) AS q_riq
    FROM scored
),
labelled AS (
    SELECT s.*,
        CASE WHEN (s.tiene_productos_inversion = 1 AND s.ingreso_disponible_mensual > 0
                   AND (s.inv_months >= 6 OR s.inv_last >= q.q_last OR s.inv_hist >= q.q_hist))
               OR (s.tiene_productos_inversion = 0 AND s.tiene_productos_ahorro = 1
                   AND s.ingreso_disponible_mensual >= q.q_disp AND s.riqueza_neta >= q.q_riq)
             THEN 1 ELSE 0 END AS target_proxy,
        floor(s.score_adopcion * 1000000.0 + 0.5) / 1000000.0 AS prob
    FROM scored s CROSS JOIN label_q q
)"""
