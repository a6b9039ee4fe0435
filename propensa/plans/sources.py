"""Jobs over the sources themselves: the opening report, ad-hoc SQL and CSV hand-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from propensa.operators.reports import segment_summary
from propensa.plans.base import build_scored, open_sources
from propensa.sources import read_csv, write_csv
from propensa.storage import output_path, publish_with

# A cross-source question asked in SQL: savings and investment holdings per commercial segment,
# from a CTE per ledger and a derived table over the deduplicated customers.
HOLDINGS_BY_SEGMENT_SQL = """
WITH savers AS (
    SELECT numero_id, SUM(saldo) AS ahorro FROM aho_cte GROUP BY numero_id
),
investors AS (
    SELECT numero_id, SUM(saldo) AS inversion FROM (
        SELECT numero_id, saldo FROM fiducuenta
        UNION ALL SELECT numero_id, saldo FROM inv_virtual_cdt
        UNION ALL SELECT numero_id, saldo FROM invesbot
    ) t GROUP BY numero_id
)
SELECT c.segmento, COUNT(*) AS clientes,
       COUNT(s.numero_id) AS con_ahorro, COUNT(i.numero_id) AS con_inversion,
       SUM(s.ahorro) AS saldo_ahorro, SUM(i.inversion) AS saldo_inversion
FROM (
    SELECT numero_id, lower(trim(MAX(desc_segmento))) AS segmento
    FROM clientes WHERE numero_id IS NOT NULL GROUP BY numero_id
) c
LEFT JOIN savers s ON c.numero_id = s.numero_id
LEFT JOIN investors i ON c.numero_id = i.numero_id
GROUP BY c.segmento
ORDER BY c.segmento
"""


def sql_over_sources(spark: SparkSession, source_dir: str, sql: str = HOLDINGS_BY_SEGMENT_SQL) -> DataFrame:
    """Runs SQL over the seven sources registered under their own names."""
    open_sources(spark, source_dir)
    return spark.sql(sql)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("segmento_prioridad", T.StringType()),
        T.StructField("clientes", T.LongType()),
        T.StructField("score_promedio", T.DoubleType()),
        T.StructField("monto_total", T.DoubleType()),
        T.StructField("monto_conservador_total", T.DoubleType()),
    ]
)


def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the tier summary as one headed CSV file and returns the file read back."""
    path = output_path(spark, "resumen_segmentos", scope=source_dir)
    summary = segment_summary(build_scored(spark, source_dir).scored)
    version = publish_with(spark, path, lambda version: write_csv(summary, version, single_file=True))
    return read_csv(spark, version, SUMMARY_SCHEMA, null_tokens=()).orderBy("segmento_prioridad")
