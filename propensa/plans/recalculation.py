"""The monthly recomputation: raw sources to the six outputs, restartable after a stop.

Outputs of a run go to ``<root>/runs/<label>/<output>`` and count as done once their Spark
commit marker exists; a restarted run skips the outputs already done and redoes the rest, so
no output is ever partial or doubled. When all six are done the run is published by appending
one row to ``<root>/published``; readers take the latest published run, so the previous month's
outputs stay visible until the new month's are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import FINAL_COLUMNS, MODEL, SCORED_COLUMNS
from propensa.operators import reports
from propensa.operators.ledgers import stacked_ledgers
from propensa.plans.base import build_scored, open_sources
from propensa.plans.modeling import run_final
from propensa.sources import open_location, read_csv, source_locations, write_csv
from propensa.storage import is_complete, output_path, scratch_tables

OUTPUTS = (
    "base_analitica_cliente",
    "resumen_segmentos",
    "base_analitica_final",
    "modelo_metricas",
    "resumen_segmentos_ml",
    "top_clientes_ml",
)


def run_label(spark: SparkSession, source_dir: str, frames: dict[str, DataFrame]) -> str:
    """The latest cut month in the ledgers, and a fingerprint of the source files.

    New or changed files give another name, so a run never mixes or repeats an earlier state.
    """
    row = stacked_ledgers(frames).agg(F.max(F.substring("fecha", 1, 7)).alias("m")).first()
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    locations = source_locations(source_dir)
    states = [
        open_location(spark, locations[name]).select(file.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
        for name in sorted(frames)
    ]
    return f"{row['m'] or 'empty'}-{hashlib.md5(repr(states).encode()).hexdigest()[:12]}"


def monthly_recalculation(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    label: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the month and return one row per output with its row count.

    ``stop_after`` ends the run after that many outputs have been written in this call, as an
    interrupted run would.
    """
    root = (root or output_path(spark, "monthly", scope=source_dir)).rstrip("/")
    frames = open_sources(spark, source_dir)  # fails early, naming a missing source
    label = label or run_label(spark, source_dir, frames)
    run_dir = f"{root}/runs/{label}"
    state: dict = {}

    def scored() -> DataFrame:
        if "scored" not in state:
            state["scored"] = build_scored(spark, source_dir).scored
        return state["scored"]

    def final():
        if "final" not in state:
            state["final"] = run_final(spark, source_dir, scored())
        return state["final"]

    makers: dict[str, Callable[[], DataFrame]] = {
        "base_analitica_cliente": lambda: scored().select(*SCORED_COLUMNS),
        "resumen_segmentos": lambda: reports.segment_summary(scored()),
        "base_analitica_final": lambda: final().final.select(*FINAL_COLUMNS),
        "modelo_metricas": lambda: final().leaderboard,
        "resumen_segmentos_ml": lambda: reports.ml_segment_summary(final().final),
        "top_clientes_ml": lambda: reports.top_customers(final().final, "prob_ml_adopcion", MODEL.campaign_size),
    }
    written = 0
    with scratch_tables(spark):
        for name in OUTPUTS:
            path = f"{run_dir}/{name}"
            if is_complete(spark, path):
                continue
            if stop_after is not None and written >= stop_after:
                raise RuntimeError(f"run {label} stopped after {written} outputs")
            write_csv(makers[name](), path, single_file=name not in ("base_analitica_cliente", "base_analitica_final"))
            written += 1
    spark.createDataFrame([(label, run_dir)], "label string, run_dir string").withColumn(
        "published_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(f"{root}/published")
    rows = []
    for name in OUTPUTS:
        counted = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
            f"{run_dir}/{name}"
        )
        rows.append((name, counted.count()))
    return spark.createDataFrame(rows, "salida string, filas long")


def published_run(spark: SparkSession, root: str) -> str:
    """Folder of the latest complete, published run."""
    row = spark.read.parquet(f"{root.rstrip('/')}/published").orderBy(F.col("published_at").desc()).first()
    return row["run_dir"]


def read_output(spark: SparkSession, run_dir: str, name: str, schema) -> DataFrame:
    return read_csv(spark, f"{run_dir}/{name}", schema, null_tokens=())
