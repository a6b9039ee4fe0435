"""Jobs of the model stage: label, split, preprocessing, the two classifiers, the leaderboard
and the 61-column final base with its reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.config import BASE_COLUMNS, DENYLIST, FINAL_COLUMNS, ID, LABEL, MODEL, SCORE, SCORED_COLUMNS
from propensa.functions import round_half_up
from propensa.operators import metrics as metric_ops
from propensa.operators import models as model_ops
from propensa.operators import prep
from propensa.operators import reports
from propensa.operators.labels import label_stats, stratified_split, with_proxy_label
from propensa.operators.scoring import log_scale, ml_amounts, scale_stats, tier, tier_cuts, with_investment_totals
from propensa.plans.base import build_scored, lazy_base
from propensa.sources import write_csv
from propensa.storage import cut_lineage, output_path, publish_with

MODEL_NAMES = ("logistic", "random_forest")


def labelled_scored(spark: SparkSession, source_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """The scored base with the proxy label, both as expressions over the written base."""
    if scored is None:
        scored = build_scored(spark, source_dir).scored
    return with_proxy_label(scored)


def stand_in_probability() -> F.Column:
    """Stand-in for a model's output: the heuristic score rounded half up to six places."""
    return round_half_up(F.col("score_adopcion"), 6)


def feature_columns(labelled: DataFrame) -> tuple[list[str], list[str]]:
    schema = labelled.select(*SCORED_COLUMNS, "target_proxy").schema
    return prep.feature_selection(schema, DENYLIST)


@dataclass
class FinalRun:
    final: DataFrame
    leaderboard: DataFrame
    winner: str
    split: DataFrame
    features: prep.FeatureModel
    models: dict


def fit_and_compare(vectors: DataFrame, features: prep.FeatureModel) -> tuple[dict, DataFrame]:
    """Both models fitted on the training rows of ``vectors``, and their metrics on the test rows, best first."""
    train_vec = vectors.where(F.col("conjunto") == "train")
    test_vec = vectors.where(F.col("conjunto") == "test")
    # The two fits are independent Spark jobs; submitting them together keeps every core busy
    # while the logistic passes (small, short jobs) run beside the forest's.
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic = pool.submit(copy_context().run, model_ops.fit_logistic, train_vec, features)
        forest = pool.submit(copy_context().run, model_ops.fit_forest, train_vec, features)
        fitted = {"logistic": logistic.result(), "random_forest": forest.result()}
    test_scores = test_vec
    for name, model in fitted.items():
        test_scores = model_ops.score(model, test_scores, out=f"p_{name}")
    test_scores = cut_lineage(test_scores.drop("numbers", "places"), "test_scores")
    long_df = metric_ops.long_scores(test_scores, "target_proxy", {n: f"p_{n}" for n in MODEL_NAMES})
    board = cut_lineage(metric_ops.leaderboard(long_df, MODEL_NAMES), "leaderboard").orderBy(
        F.col("auc_roc").desc_nulls_last(), "modelo"
    )
    return fitted, board


def run_final(spark: SparkSession, source_dir: str, scored: DataFrame | None = None) -> FinalRun:
    """Label, split, fit both models on training rows, pick the best on test rows, score all.

    Besides the base, the only wide table written is the one with every row's probability.
    """
    labelled = labelled_scored(spark, source_dir, scored)
    split = stratified_split(labelled)
    num_cols, cat_cols = feature_columns(split)
    train = split.where(F.col("conjunto") == "train")
    features = prep.fit_features(train, num_cols, cat_cols)
    vectors = cut_lineage(features.transform(split, keep=(ID, "target_proxy", "conjunto")), "vectors")
    fitted, board = fit_and_compare(vectors, features)
    winner = board.first()["modelo"]
    scored_all = cut_lineage(
        model_ops.score(fitted[winner], features.transform(split, keep=split.columns), out="prob_ml_adopcion").drop("numbers", "places"),
        "scored_all",
    )
    high, mid = tier_cuts(scored_all, "prob_ml_adopcion", SCORE)
    adjusted, conservative = ml_amounts(F.col("monto_potencial_12m"), F.col("prob_ml_adopcion"))
    final = scored_all.select(
        *SCORED_COLUMNS,
        "target_proxy",
        "prob_ml_adopcion",
        tier(F.col("prob_ml_adopcion"), high, mid).alias("segmento_ml"),
        adjusted.alias("monto_potencial_12m_ml"),
        conservative.alias("monto_potencial_12m_ml_conservador"),
    ).select(*FINAL_COLUMNS)
    return FinalRun(final, board, winner, split, features, fitted)


# --- jobs ---------------------------------------------------------------------------------


def proxy_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_scored(spark, source_dir).select(ID, "target_proxy")


def label_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four whole-population thresholds behind the proxy label, for auditing it."""
    stats = label_stats(build_scored(spark, source_dir).scored)
    rows = [
        ("inv_last", LABEL.inv_last_p, stats.inv_last),
        ("inv_hist", LABEL.inv_hist_p, stats.inv_hist),
        ("ingreso_disponible_mensual", LABEL.prospect_p, stats.disponible),
        ("riqueza_neta", LABEL.prospect_p, stats.riqueza),
    ]
    return spark.createDataFrame(rows, "columna string, p double, valor double")


def feature_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's features. Only the base's schema is needed: all that scoring and labelling add is denied."""
    num, cat = prep.feature_selection(lazy_base(spark, source_dir).schema, DENYLIST)
    rows = [(c, "numeric") for c in num] + [(c, "categorical") for c in cat]
    return spark.createDataFrame(rows, "feature string, kind string")


def stratified_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_split(labelled_scored(spark, source_dir)).select(ID, "target_proxy", "conjunto")


def _fitted_on_all(spark: SparkSession, source_dir: str) -> tuple[DataFrame, prep.FeatureModel]:
    """Preprocessing fitted on every labelled row (the default training table)."""
    labelled = labelled_scored(spark, source_dir)
    num, cat = feature_columns(labelled)
    return labelled, prep.fit_features(labelled, num, cat)


def median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fm = _fitted_on_all(spark, source_dir)
    return prep.statistics_tables(spark, fm)["median_impute"]


def std_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fm = _fitted_on_all(spark, source_dir)
    return prep.statistics_tables(spark, fm)["std_scale"]


def mode_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fm = _fitted_on_all(spark, source_dir)
    return prep.statistics_tables(spark, fm)["mode_impute"]


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fm = _fitted_on_all(spark, source_dir)
    return prep.statistics_tables(spark, fm)["one_hot_encode"]


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled, fm = _fitted_on_all(spark, source_dir)
    return fm.transform(labelled).select(ID, fm.features())


def balanced_class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    weights = prep.class_weights(labelled_scored(spark, source_dir))
    rows = [(int(c), int(m), float(w)) for c, (m, w) in sorted(weights.items())]
    return spark.createDataFrame(rows, "target_proxy int, filas long, peso double")


def logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the logistic model fitted on every labelled row."""
    labelled, fm = _fitted_on_all(spark, source_dir)
    vectors = cut_lineage(fm.transform(labelled, keep=(ID, "target_proxy")), "vectors_all")
    return model_ops.logistic_terms(model_ops.fit_logistic(vectors, fm), fm)


def random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest probabilities on the held-out rows."""
    labelled = labelled_scored(spark, source_dir)
    split = stratified_split(labelled)
    num, cat = feature_columns(split)
    fm = prep.fit_features(split.where(F.col("conjunto") == "train"), num, cat)
    vectors = cut_lineage(fm.transform(split, keep=(ID, "target_proxy", "conjunto")), "vectors")
    model = model_ops.fit_forest(vectors.where(F.col("conjunto") == "train"), fm)

    test = vectors.where(F.col("conjunto") == "test")
    return model_ops.score(model, test).select(ID, "target_proxy", "prob")


def final_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_final(spark, source_dir).final


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign list: the customers with the highest model probability, all 61 columns."""
    final = run_final(spark, source_dir).final
    return reports.top_customers(final, "prob_ml_adopcion", MODEL.campaign_size)


def feature_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature vectors as the final base builds them: preprocessing fitted on the training side
    of the split only, applied to every customer."""
    split = stratified_split(labelled_scored(spark, source_dir))
    num, cat = feature_columns(split)
    fm = prep.fit_features(split.where(F.col("conjunto") == "train"), num, cat)
    return fm.transform(split, keep=(ID, "conjunto")).select(ID, "conjunto", fm.features())


def batch_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_final(spark, source_dir).final.select(ID, "prob_ml_adopcion")


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out metrics of both models, best first; also written as the metrics table."""
    board = run_final(spark, source_dir).leaderboard
    path = output_path(spark, "modelo_metricas", scope=source_dir)
    publish_with(spark, path, lambda version: write_csv(board, version, single_file=True))
    return board


def tier_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tier_agreement(run_final(spark, source_dir).final)


def _stand_in(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_scored(spark, source_dir).withColumn("prob", stand_in_probability())


def _stand_in_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_ops.long_scores(_stand_in(spark, source_dir), "target_proxy", {"score": "prob"})


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_ops.rank_metrics(_stand_in_long(spark, source_dir)).select("auc_roc")


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_ops.rank_metrics(_stand_in_long(spark, source_dir)).select("auc_pr")


def top_decile_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_ops.top_fraction_metrics(_stand_in_long(spark, source_dir), ["score"]).select(
        "cut", "precision_top10", "recall_top10"
    )


def f1_at_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_ops.f1_metrics(_stand_in_long(spark, source_dir)).select("f1")


def ranking_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaderboard of two fixed rankers: the heuristic score and scaled estimated income."""
    labelled = labelled_scored(spark, source_dir)
    stats = scale_stats(with_investment_totals(labelled))
    ranked = labelled.select(
        "target_proxy",
        stand_in_probability().alias("score"),
        round_half_up(log_scale(F.col("estimador_ingreso"), stats.estimador), 6).alias("estimador"),
    )
    long_df = metric_ops.long_scores(ranked, "target_proxy", {"score": "score", "estimador": "estimador"})
    return metric_ops.leaderboard(long_df, ["estimador", "score"])


def ml_adjusted_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = build_scored(spark, source_dir).scored
    adjusted, conservative = ml_amounts(F.col("monto_potencial_12m"), stand_in_probability())
    return scored.select(ID, adjusted.alias("monto_potencial_12m_ml"), conservative.alias("monto_potencial_12m_ml_conservador"))


def ml_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-tier summary on the stand-in probability (the heuristic score, rounded)."""
    scored = build_scored(spark, source_dir).scored.withColumn("prob_ml_adopcion", stand_in_probability())
    high, mid = tier_cuts(scored, "prob_ml_adopcion", SCORE)
    adjusted, conservative = ml_amounts(F.col("monto_potencial_12m"), F.col("prob_ml_adopcion"))
    final = scored.select(
        ID,
        "prob_ml_adopcion",
        tier(F.col("prob_ml_adopcion"), high, mid).alias("segmento_ml"),
        conservative.alias("monto_potencial_12m_ml_conservador"),
    )
    return reports.ml_segment_summary(final)


def population_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.population_kpis(labelled_scored(spark, source_dir))


def label_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.label_by_tier(labelled_scored(spark, source_dir))


def leakage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single-column ROC AUC of every numeric base column against the label."""
    labelled = labelled_scored(spark, source_dir)
    numeric = [
        f.name
        for f in labelled.select(*BASE_COLUMNS).schema.fields
        if f.name != ID and isinstance(f.dataType, T.NumericType)
    ]
    long_df = metric_ops.long_scores(labelled, "target_proxy", {c: c for c in numeric})
    auc = metric_ops.rank_metrics(long_df).select(F.col("modelo").alias("columna"), "auc_roc")
    names = spark.createDataFrame([(c, c in set(DENYLIST)) for c in numeric], "columna string, excluida boolean")
    return names.join(auc, "columna", "left").select("columna", "auc_roc", "excluida")
