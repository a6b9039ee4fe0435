"""The adoption model retrained on what customers did: their first investment after a cut-off month.

Features come from the three months up to the cut-off, and the outcome from all later ones. So nothing
that landed later tells the model about a customer but the outcome that it learns to predict.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import BASE_COLUMNS, DENYLIST, ID, LEDGER_NAMES
from propensa.functions import month_of
from propensa.operators import models, prep
from propensa.operators.base import customer_base
from propensa.operators.labels import stratified_split
from propensa.operators.runs import INVESTMENTS
from propensa.plans.base import open_sources
from propensa.plans.modeling import fit_and_compare
from propensa.sources import write_csv
from propensa.storage import cut_lineage, output_path, publish_with

#: First and last month of the features, for learning and for today's scores.
LEARNED, TODAY = ("2024-01", "2024-03"), ("2024-11", "2025-01")


def base_of_months(frames: Mapping[str, DataFrame], months: tuple[str, str]) -> DataFrame:
    """The customer base from the ledger rows of these months alone."""
    inside = {name: frames[name].where(month_of(F.col("fecha")).between(*months)) for name in LEDGER_NAMES}
    return customer_base({**frames, **inside})


def adoption_after(frames: Mapping[str, DataFrame], months: tuple[str, str]) -> DataFrame:
    """Customers without an investment up to the last of these months, their features then, and whether one followed."""
    rows = reduce(DataFrame.union, [frames[spec.source].select(ID, month_of(F.col("fecha")).alias("month")) for spec in INVESTMENTS])
    first = rows.where(F.col(ID).isNotNull() & F.col("month").isNotNull()).groupBy(ID).agg(F.min("month").alias("_first"))
    known = base_of_months(frames, months).join(first, ID, "left").where(F.col("_first").isNull() | (F.col("_first") > months[1]))
    return known.select(*BASE_COLUMNS, F.col("_first").isNotNull().cast("int").alias(models.LABEL))


def observed_adoption_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a first investment per customer without one at the cut-off: as seen then, and for those
    still without one, today. The test metrics of both models are written beside it."""
    frames = open_sources(spark, source_dir)
    split = stratified_split(cut_lineage(adoption_after(frames, LEARNED), "adoption"))
    features = prep.fit_features(split.where(F.col("conjunto") == "train"), *prep.feature_selection(split.select(*BASE_COLUMNS).schema, DENYLIST))
    vectors = cut_lineage(features.transform(split, keep=(ID, models.LABEL, "conjunto")), "vectors")
    fitted, board = fit_and_compare(vectors, features)
    path = output_path(spark, "adopcion_observada_metricas", scope=source_dir)
    publish_with(spark, path, lambda version: write_csv(board, version, single_file=True))
    winner = fitted[board.first()["modelo"]]
    then = models.score(winner, vectors, out="prob_corte").select(ID, F.col(models.LABEL).alias("adopto"), "conjunto", "prob_corte")
    now = models.score(winner, features.transform(base_of_months(frames, TODAY)), out="prob_hoy").select(F.col(ID).alias("_id"), "prob_hoy")
    both = then.join(now, F.col(ID).eqNullSafe(F.col("_id")), "left")
    return both.select(ID, "adopto", "conjunto", "prob_corte", F.when(F.col("adopto") == 0, F.col("prob_hoy")).alias("prob_hoy"))
