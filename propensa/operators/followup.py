"""What an earlier run's estimates came to: adoption and balances since, better weights, and drift.

Each operator compares customers of two scored runs, or one run's customers with each other. Rows of two
runs meet by id, the customer without an id included.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import CUSTOMERS, ID, SCORE, TIER_HIGH, ScoreConfig
from propensa.functions import month_of, ratio_or, round_half_up
from propensa.operators import scoring as sc
from propensa.operators.customers import customer_dedup
from propensa.operators.quantiles import exact_quantiles
from propensa.operators.ranks import row_numbers, running_totals
from propensa.operators.reports import normalized_segment
from propensa.operators.runs import INVESTMENTS
from propensa.storage import cut_lineage

#: The score's components with the names of their weights in the configuration.
WEIGHTS = {
    "c_disponible": "w_disponible", "c_riqueza": "w_riqueza", "c_inv_last": "w_inv_last",
    "c_traccion": "w_traccion", "c_estimador": "w_estimador", "c_flag": "w_flag",
}
PILOT, CONTROL = "piloto", "control"
#: Values that a task counts when hardly any of them are equal.
TASK_VALUES = 1_000_000


def _matched(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of both frames with the same id; columns of ``after`` must have names of their own."""
    later = after.withColumnRenamed(ID, "_id")
    return before.join(later, F.col(ID).eqNullSafe(F.col("_id"))).drop("_id")


def potential_vs_captured(before: DataFrame, after: DataFrame) -> DataFrame:
    """Adoption and new investment balances since an earlier run, against the amounts it estimated.

    Customers count under the segment and tier they had then. Ratios over nothing are NULL.
    """
    then = sc.with_investment_totals(before).select(
        ID, normalized_segment().alias("segmento"), "segmento_prioridad", "monto_potencial_12m",
        (F.col("tiene_productos_inversion") == 0).alias("without"), F.col("inv_last").alias("balance"),
    )
    now = sc.with_investment_totals(after).select(ID, (F.col("tiene_productos_inversion") == 1).alias("holds"), F.col("inv_last").alias("balance_now"))
    sums = _matched(then, now).groupBy("segmento", "segmento_prioridad").agg(
        F.count("*").alias("clientes"),
        F.count_if("without").alias("sin_inversion"),
        F.count_if(F.col("without") & F.col("holds")).alias("nuevos"),
        F.sum("monto_potencial_12m").alias("monto_estimado"),
        F.sum(F.col("balance_now") - F.col("balance")).alias("monto_captado"),
    )
    return sums.select(
        "segmento", "segmento_prioridad", "clientes", "sin_inversion", "nuevos",
        ratio_or(F.col("nuevos"), F.col("sin_inversion"), None).alias("tasa_adopcion"),
        "monto_estimado", "monto_captado",
        ratio_or(F.col("monto_captado"), F.col("monto_estimado"), None).alias("cumplimiento"),
    )


def weight_sensitivity(parts: DataFrame, cfg: ScoreConfig = SCORE) -> DataFrame:
    """How the tiers change if one component of the score is left out: one row per component.

    ``parts`` holds the weighted components. Each reduced score gets tiers by its own quantiles.
    """
    scores = {"score": sc.score_from_components({name: F.col(name) for name in WEIGHTS})}
    for left_out in WEIGHTS:
        scores[left_out] = sc.score_from_components({name: F.col(name) for name in WEIGHTS if name != left_out})
    scored = parts.select(*[score.alias(name) for name, score in scores.items()])
    cuts = exact_quantiles(scored, list(scores), [cfg.tier_mid_p, cfg.tier_high_p])
    tiers = scored.select(*[sc.tier(F.col(name), cuts[name, cfg.tier_high_p], cuts[name, cfg.tier_mid_p]).alias(name) for name in scores])
    high = F.col("score") == TIER_HIGH
    counts, rows = [], []
    for name, weight in WEIGHTS.items():
        stays = F.col(name) == TIER_HIGH
        measures = {"siguen": high & stays, "salen": high & ~stays, "entran": ~high & stays, "cambian": F.col(name) != F.col("score")}
        counts += [F.count_if(condition).alias(f"{name}_{measure}") for measure, condition in measures.items()]
        values = [F.col(f"{name}_{measure}").alias(measure) for measure in measures]
        rows.append(F.struct(F.lit(name).alias("componente"), F.lit(getattr(cfg, weight)).alias("peso"), *values))
    return tiers.agg(*counts).select(F.inline(F.array(*rows)))


def calibrated_adoption(before: DataFrame, after: DataFrame) -> DataFrame:
    """Chance of a first investment, as observed at each score since an earlier run, for today's customers without one.

    The chance is the non-decreasing function of the score that fits the outcomes best. It is constant
    between learned scores, and below the lowest. Scores are rounded to six places, so the function has at
    most a million steps however many customers there are. Without anyone to learn from it is NULL.
    """
    score = round_half_up(F.col("score_adopcion"))
    without = F.col("tiene_productos_inversion") == 0
    now = after.select(ID, F.col("tiene_productos_inversion").cast("double").alias("adopted"))
    outcomes = _matched(before.where(without).select(ID, score.alias("score")), now)
    learned = cut_lineage(outcomes.groupBy("score").agg(F.avg("adopted").alias("share"), F.count("*").cast("double").alias("customers")), "outcomes")
    today = after.where(without).select(ID, score.alias("score_adopcion"), "monto_potencial_12m")
    if learned.isEmpty():
        chance = today.withColumn("prob_adopcion", F.lit(None).cast("double"))
    else:
        fitted = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="customers").fit(learned)
        scores, values = fitted.boundaries.toArray(), fitted.predictions.toArray()
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        # The first step holds below the lowest learned score too.
        steps = [(0.0, float(values[0])), *((float(i + 1), float(values[start])) for i, start in enumerate(starts))]
        table = after.sparkSession.createDataFrame(steps, "step double, prob_adopcion double")
        splits = [float("-inf"), *map(float, scores[starts]), float("inf")]
        chance = Bucketizer(splits=splits, inputCol="score_adopcion", outputCol="step").transform(today).join(F.broadcast(table), "step")
    return chance.select(ID, "score_adopcion", "prob_adopcion", (F.col("prob_adopcion") * F.col("monto_potencial_12m")).alias("monto_esperado"))


def unweighted(cfg: ScoreConfig = SCORE) -> ScoreConfig:
    """The same configuration with every component at its full scale from 0 to 1."""
    return replace(cfg, **dict.fromkeys(WEIGHTS.values(), 1.0))


def nonnegative_fit(products: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Coefficients of at least 0 with the least squared error, from covariances among the
    columns (``products``) and with the outcome.

    The best ones are an ordinary fit to the columns whose coefficient isn't 0. With a handful of
    columns every such choice can be tried. Constant columns get 0.
    """
    usable = [i for i in range(len(outcome)) if products[i, i] > 1e-15]
    best, least = np.zeros(len(outcome)), 0.0
    for size in range(1, len(usable) + 1):
        for chosen in map(list, combinations(usable, size)):
            found = np.linalg.lstsq(products[np.ix_(chosen, chosen)], outcome[chosen], rcond=None)[0]
            error = found @ products[np.ix_(chosen, chosen)] @ found - 2 * found @ outcome[chosen]
            if (found >= 0).all() and error < least:
                best, least = np.zeros(len(outcome)), error
                best[chosen] = found
    return best


def recalibrated_weights(before: DataFrame, after: DataFrame, cfg: ScoreConfig = SCORE) -> ScoreConfig:
    """The configuration with weights refitted to whose investments grew since an earlier run.

    ``before`` holds the unweighted components and ``inv_last``, ``after`` holds ``inv_last``. One pass
    takes the covariances, and the weights follow from those few numbers. If no component speaks for
    growth, the weights stay.
    """
    grown = _matched(before, after.select(ID, F.col("inv_last").alias("balance_now")))
    rows = grown.select(*WEIGHTS, (F.col("balance_now") > F.col("inv_last")).cast("double").alias("grew"))
    pairs = [(a, b) for i, a in enumerate(WEIGHTS) for b in [*list(WEIGHTS)[i:], "grew"]]
    found = rows.agg(*[F.covar_pop(a, b).alias(f"{a}:{b}") for a, b in pairs]).first()
    of = lambda a, b: found[f"{a}:{b}"] if (a, b) in pairs else found[f"{b}:{a}"]
    if of("c_flag", "grew") is None:
        return cfg
    fitted = nonnegative_fit(np.array([[of(a, b) for b in WEIGHTS] for a in WEIGHTS]), np.array([of(a, "grew") for a in WEIGHTS]))
    if not fitted.any():
        return cfg
    return replace(cfg, **{weight: float(value) for weight, value in zip(WEIGHTS.values(), fitted / fitted.sum())})


def weight_changes(spark: SparkSession, old: ScoreConfig, new: ScoreConfig) -> DataFrame:
    """Old and new weight of each component."""
    rows = [(name, asdict(old)[weight], asdict(new)[weight]) for name, weight in WEIGHTS.items()]
    return spark.createDataFrame(rows, "componente string, peso double, peso_nuevo double")


def pilot_groups(scored: DataFrame, seed: int = 42) -> DataFrame:
    """Pilot and control group of matched customers within each segment.

    Neighbours by score form a pair, and a draw that depends only on the seed, the segment and the pair
    puts one of them in each group. Customers without an id can't be contacted and are left out.
    """
    customers = scored.where(F.col(ID).isNotNull()).select(ID, normalized_segment().alias("segmento"), round_half_up(F.col("score_adopcion")).alias("score"))
    placed = row_numbers(customers, "segmento", [F.col("score").desc(), F.col(ID).asc()])
    pair = F.ceil(F.col("row_number") / 2).cast("long")
    draw = F.xxhash64(F.lit(seed), F.coalesce("segmento", F.lit("")), pair)
    first_is_pilot, is_first = F.pmod(draw, F.lit(2)) == 0, F.col("row_number") % 2 == 1
    return placed.select(ID, "segmento", pair.alias("par"), F.when(first_is_pilot == is_first, PILOT).otherwise(CONTROL).alias("grupo"))


def investor_retention(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Share of investors still active in each month since their first one, per commercial segment.

    A customer is active in a month with a row in any investment ledger. Rows without a date, or with an
    id that the customer master lacks, don't count.
    """
    rows = reduce(DataFrame.union, [frames[spec.source].select(ID, month_of(F.col("fecha")).alias("mes")) for spec in INVESTMENTS])
    months = rows.where(F.col("mes").isNotNull() & F.col(ID).isNotNull()).groupBy(ID).agg(F.collect_set("mes").alias("months"))
    customers = customer_dedup(frames[CUSTOMERS]).select(ID, normalized_segment().alias("segmento"))
    investors = months.join(customers, ID).select("segmento", F.array_min("months").alias("cohorte"), F.explode("months").alias("mes"))
    active = cut_lineage(investors.groupBy("segmento", "cohorte", "mes").agg(F.count("*").alias("activos")), "active")
    # Everyone is active in the first month, so its count is the cohort's size.
    cohorts = active.where("mes = cohorte").select("segmento", "cohorte", F.col("activos").alias("clientes"))
    calendar = active.agg(F.collect_set("mes").alias("calendar"))
    later = F.explode(F.filter("calendar", lambda month: month >= F.col("cohorte"))).alias("mes")
    grid = cohorts.crossJoin(F.broadcast(calendar)).select("*", later).drop("calendar")
    counts = active.select(F.col("segmento").alias("_segment"), F.col("cohorte").alias("_cohort"), F.col("mes").alias("_month"), "activos")
    same = F.col("segmento").eqNullSafe(F.col("_segment")) & (F.col("cohorte") == F.col("_cohort")) & (F.col("mes") == F.col("_month"))
    still = F.coalesce("activos", F.lit(0).cast("long"))
    return grid.join(counts, same, "left").select("segmento", "cohorte", "mes", "clientes", still.alias("activos"), (still / F.col("clientes")).alias("retencion"))


def value_counts(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str], tasks: int) -> DataFrame:
    """How many rows of each run (``then``, ``now``) hold each value of each variable, numbers as ten-thousandths.

    The rows are dealt into small lots, and every lot is counted by itself. A frequent value then has one row
    per lot, so the lots' counts can be spread by value over as many tasks.
    """
    entries = [(c, F.floor(F.col(c).cast("double") * 10_000 + 0.5), F.lit(None).cast("string")) for c in numbers]
    entries += [(c, F.lit(None).cast("long"), F.col(c)) for c in texts]
    values = F.array(*[F.struct(F.lit(c).alias("variable"), n.alias("number"), t.alias("text")) for c, n, t in entries])
    keys, totals = ["variable", "number", "text"], [F.sum(c).alias(c) for c in ("then", "now")]
    lots = rows.withColumn("lot", F.monotonically_increasing_id() % (8 * tasks)).repartition(tasks, "lot")
    of_lots = lots.select("lot", "then", "now", F.inline(values)).groupBy("lot", *keys).agg(*totals)
    return of_lots.repartition(tasks, *keys).groupBy(*keys).agg(*totals)


def feature_drift(before: DataFrame, after: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """How far each variable's distribution moved between two runs, from 0 to 1, and its means.

    For numbers, rounded to four places, this is the greatest gap between the runs' shares of customers up
    to any value. For text it is half the sum of the gaps between the categories' shares; NULL is a category.
    """

    means = [run.agg(F.count("*").alias("rows"), *[F.avg(c).alias(c) for c in numbers]).first() for run in (before, after)]
    sizes = [max(row["rows"], 1) for row in means]
    tasks = math.ceil(sum(sizes) * (len(numbers) + len(texts)) / TASK_VALUES) or 1
    marked = [run.select(*numbers, *texts, F.lit(then).alias("then"), F.lit(1 - then).alias("now")) for run, then in ((before, 1), (after, 0))]
    counts = cut_lineage(value_counts(marked[0].union(marked[1]), numbers, texts, tasks), "value_counts")

    def gap(then: Column, now: Column) -> Column:
        return F.abs(then / sizes[0] - now / sizes[1])

    running = running_totals(counts.where(F.col("variable").isin(*numbers) & F.col("number").isNotNull()), "variable", ["number"], ["then", "now"])
    up_to = gap(F.col("then_before") + F.col("then"), F.col("now_before") + F.col("now"))
    moved = running.groupBy("variable").agg(F.max(up_to).alias("distancia"))
    of_text = counts.where(F.col("variable").isin(*texts)).groupBy("variable").agg((F.sum(gap(F.col("then"), F.col("now"))) / 2).alias("distancia"))
    rows = [(c, means[0][c], means[1][c]) for c in numbers] + [(c, None, None) for c in texts]
    listed = before.sparkSession.createDataFrame(rows, "variable string, media_antes double, media_ahora double")
    found = listed.join(moved.unionByName(of_text), "variable", "left")
    return found.select("variable", F.coalesce("distancia", F.lit(0.0)).alias("distancia"), "media_antes", "media_ahora")
