"""Model preparation: feature screening, imputation, scaling, one-hot encoding, class weights.

Every statistic is learned from training rows only with distributed aggregates. Medians, deviations
and most frequent values come back as a few numbers and words; the categories stay a table, however
many there are. Applying them is a projection and a join with that table, in built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.config import DENYLIST, ID
from propensa.operators.quantiles import exact_quantiles
from propensa.storage import cut_lineage


def feature_selection(schema: T.StructType, denylist: Sequence[str] = DENYLIST) -> tuple[list[str], list[str]]:
    """Columns that survive the denylist, split into numeric and text (categorical)."""
    deny = set(denylist)
    num, cat = [], []
    for f in schema.fields:
        if f.name in deny:
            continue
        if isinstance(f.dataType, T.NumericType):
            num.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            cat.append(f.name)
    return num, cat


@dataclass(frozen=True)
class FeatureModel:
    """Fitted preprocessing: medians and scales of numerics, modes and categories of text.

    ``categories`` is a table (``feature``, ``categoria``, ``posicion``) that is joined to the rows;
    only the number of each feature's categories (``sizes``) is known outside it.
    """

    num_cols: tuple[str, ...]
    cat_cols: tuple[str, ...]
    medians: dict[str, float | None]
    scales: dict[str, float]
    modes: dict[str, str | None]
    categories: DataFrame
    sizes: dict[str, int]

    def imputed_numeric(self, c: str) -> Column:
        """A column without any training value is 0 throughout."""
        return F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c) or 0.0))

    def transform(self, df: DataFrame, keep: Sequence[str] = (ID,)) -> DataFrame:
        """Adds ``numbers``, the imputed and scaled numerics, and ``places``, the position of each text
        feature's category, next to ``keep``. A category unknown in training has the feature's size as its place."""
        numbers = F.array(*[self.imputed_numeric(c) / F.lit(self.scales[c]) for c in self.num_cols]).cast("array<double>")
        rows = df.select(*keep, numbers.alias("numbers"), *[imputed_category(c, self.modes).alias(f"_value_{c}") for c in self.cat_cols])
        for c in self.cat_cols:
            own = self.categories.where(F.col("feature") == c).select(F.col("categoria").alias(f"_value_{c}"), F.col("posicion").alias(f"_place_{c}"))
            rows = rows.join(own, f"_value_{c}", "left")
        places = F.array(*[F.coalesce(F.col(f"_place_{c}"), F.lit(self.sizes[c])).cast("int") for c in self.cat_cols]).cast("array<int>")
        return rows.select(*keep, "numbers", places.alias("places"))

    def features(self) -> Column:
        """The whole vector of a transformed row: its numbers, then one 0/1 indicator per category."""
        indicator = lambda place: lambda i: (i == place).cast("double")
        blocks = [F.transform(F.sequence(F.lit(0), F.lit(self.sizes[c] - 1)), indicator(F.get("places", i))) for i, c in enumerate(self.cat_cols) if self.sizes[c]]
        return F.concat("numbers", *blocks).alias("features")

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Transformed rows with the same vector as a sparse ML vector ``vec``."""
        known = [(i, c) for i, c in enumerate(self.cat_cols) if self.sizes[c]]
        scalars = {f"_number_{i}": F.get("numbers", F.lit(i)) for i in range(len(self.num_cols))}
        places, blocks = [f"_place_{c}" for _, c in known], [f"_block_{c}" for _, c in known]
        staged = rows.withColumns(scalars | {f"_place_{c}": F.get("places", F.lit(i)).cast("double") for i, c in known})
        if known:
            greatest = rows.sparkSession.range(1).select(*[F.lit(self.sizes[c] - 1.0).alias(f"_place_{c}") for _, c in known])
            staged = OneHotEncoder(inputCols=places, outputCols=blocks, handleInvalid="keep").fit(greatest).transform(staged)
        return VectorAssembler(inputCols=[*scalars, *blocks], outputCol="vec").transform(staged).drop(*scalars, *places, *blocks)


def imputed_category(c: str, modes: dict[str, str | None]) -> Column:
    return F.coalesce(F.col(c), F.lit(modes.get(c)).cast("string"))


def fit_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    qs = exact_quantiles(train, list(cols), [0.5])
    return {c: qs[(c, 0.5)] for c in cols}


def fit_scales(train: DataFrame, cols: Sequence[str], medians: dict[str, float | None]) -> dict[str, float]:
    """Population standard deviation after imputation; 1 when it is 0 or undefined."""
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        if medians.get(c) is not None:
            x = F.coalesce(x, F.lit(medians[c]))
        exprs.append(F.stddev_pop(x).alias(c))
    row = train.agg(*exprs).first()
    out = {}
    for c in cols:
        s = row[c]
        out[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return out


def fit_modes(train: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties go to the smallest value (binary order)."""
    stacked = train.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    counted = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best"))
    found = {r["feature"]: r["best"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fit_categories(train: DataFrame, cols: Sequence[str], modes: dict[str, str | None]) -> DataFrame:
    """Distinct training values of each column after mode imputation, with their rank in binary order.

    A distributed sort gives every task an unbroken stretch of the values, so a value's rank is its
    place in the stretch plus the lengths of the stretches before.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), imputed_category(c, modes).alias("categoria")) for c in cols])
    found = train.select(F.inline(values)).where(F.col("categoria").isNotNull()).distinct()
    ordered = cut_lineage(found.orderBy("feature", "categoria").withColumn("_at", F.monotonically_increasing_id()), "categories")
    stretch = F.shiftright("_at", 33).alias("_stretch")
    before = Window.partitionBy("feature").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ordered.groupBy("feature", stretch).agg(F.min("_at").alias("_first"), F.count("_at").alias("_rows"))
    offsets = stretches.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ranked = ordered.withColumn("_stretch", stretch).join(offsets, ["feature", "_stretch"])
    return ranked.select("feature", "categoria", (F.col("_at") - F.col("_first") + F.col("_before")).alias("posicion"))


def category_counts(categories: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    return dict.fromkeys(cols, 0) | {r["feature"]: r["count"] for r in categories.groupBy("feature").count().collect()}


def fit_features(train: DataFrame, num_cols: Sequence[str], cat_cols: Sequence[str]) -> FeatureModel:
    medians = fit_medians(train, num_cols) if num_cols else {}
    scales = fit_scales(train, num_cols, medians) if num_cols else {}
    modes = fit_modes(train, cat_cols)
    categories = cut_lineage(fit_categories(train, cat_cols, modes), "category_ranks")
    return FeatureModel(tuple(num_cols), tuple(cat_cols), medians, scales, modes, categories, category_counts(categories, cat_cols))


def class_weights(train: DataFrame, label: str = "target_proxy") -> dict[int, tuple[int, float]]:
    """Per class: training rows and the balancing weight ``n / (2 * rows)``."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    k = len(counts) if len(counts) > 0 else 1
    classes = max(2, k)
    return {c: (m, n / (classes * m)) for c, m in counts.items()}


def weight_column(weights: dict[int, tuple[int, float]], label: str = "target_proxy") -> Column:
    mapping = F.create_map(*[x for c, (_, w) in weights.items() for x in (F.lit(c), F.lit(w))])
    return mapping[F.col(label)]


def statistics_tables(spark: SparkSession, model: FeatureModel) -> dict[str, DataFrame]:
    """The fitted statistics as small tables, one per preprocessing step."""
    return {
        "median_impute": spark.createDataFrame(
            [(c, model.medians[c]) for c in model.num_cols], "feature string, mediana double"
        ),
        "std_scale": spark.createDataFrame(
            [(c, model.scales[c]) for c in model.num_cols], "feature string, escala double"
        ),
        "mode_impute": spark.createDataFrame([(c, model.modes[c]) for c in model.cat_cols], "feature string, moda string"),
        "one_hot_encode": model.categories,
    }
