"""Every past month's run of the score at once, and what the runs say about customers and tiers.

A run of a month sees the ledger rows that had landed by its end. Only investments enter the score, so
each customer's rows in those ledgers are summed up per landing month in one aggregation, and the runs
read the customer's state off that short list. Population statistics are taken for all runs together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.config import CUSTOMERS, ESTIMATES, ID, LEDGER_NAMES, LEDGERS, LOADED_AT, SCORE, ScoreConfig
from propensa.functions import latest_key, month_of
from propensa.operators import scoring as sc
from propensa.operators.base import disposable_income, investment_holder, net_worth, zero_fill
from propensa.operators.customers import customer_dedup, income_estimate
from propensa.operators.quantiles import quantile_values
from propensa.storage import cut_lineage

INVESTMENTS = tuple(spec for spec in LEDGERS if spec.prefix in ("fidu", "cdt", "inv"))
RUN_SCHEMA = f"""{ID} long, mes string, tiene_productos_inversion int, score_adopcion double, segmento_prioridad string,
    monto_potencial_12m double, monto_potencial_12m_conservador double"""


def landing_month(loaded_at: Column) -> Column:
    """Calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(loaded_at) / 86_400_000_000).cast("int")
    return month_of(F.date_add(F.lit("1970-01-01").cast("date"), days))


def run_months(frames: Mapping[str, DataFrame]) -> list[str]:
    """The months in which any ledger row landed, in order."""
    landed = [frames[name].select(landing_month(F.col(LOADED_AT)).alias("mes")).distinct() for name in LEDGER_NAMES]
    return sorted(row["mes"] for row in reduce(DataFrame.union, landed).distinct().collect())


def investment_changes(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per id a list of what each landing month brought: the latest row, and months not seen before."""
    keys = [ID, "ledger", "landed"]
    rows = [
        frames[spec.source].select(
            ID, F.lit(spec.prefix).alias("ledger"), landing_month(F.col(LOADED_AT)).alias("landed"), month_of(F.col("fecha")).alias("month"),
            latest_key(F.col("fecha"), F.col("saldo")).alias("latest"),
        )
        for spec in INVESTMENTS
    ]
    found = reduce(DataFrame.union, rows).groupBy(*keys, "month").agg(F.max("latest").alias("latest"))
    first = F.min("landed").over(Window.partitionBy(ID, "ledger", "month"))
    new = (F.col("month").isNotNull() & (F.col("landed") == first)).cast("int")
    changes = found.withColumn("new", new).groupBy(*keys).agg(F.max("latest").alias("latest"), F.sum("new").alias("months"))
    return changes.groupBy(ID).agg(F.collect_list(F.struct("ledger", "landed", "latest", "months")).alias("changes"))


def customers_by_run(frames: Mapping[str, DataFrame], months: Sequence[str]) -> DataFrame:
    """What the score needs of every customer in every run."""
    people = zero_fill(customer_dedup(frames[CUSTOMERS]).join(income_estimate(frames[ESTIMATES]), ID, "left"))
    people = people.select(ID, "estimador_ingreso", disposable_income().alias("ingreso_disponible_mensual"), net_worth().alias("riqueza_neta"))
    runs = F.explode(F.array(*map(F.lit, months))).alias("mes")
    rows = people.join(investment_changes(frames), ID, "left").select("*", runs)
    known = F.filter("changes", lambda change: change["landed"] <= F.col("mes"))
    rows = rows.withColumn("changes", F.when(F.col("changes").isNotNull(), known).otherwise(F.array()))
    of_ledger = lambda prefix: F.filter("changes", lambda change: change["ledger"] == prefix)
    state = {}
    for spec in INVESTMENTS:
        own = of_ledger(spec.prefix)
        state |= {
            f"{spec.prefix}_n_reg": F.size(own),
            f"{spec.prefix}_n_meses": F.aggregate(own, F.lit(0).cast("long"), lambda total, change: total + change["months"]),
            f"{spec.prefix}_saldo_last": F.coalesce(F.array_max(F.transform(own, lambda change: change["latest"]))["saldo"], F.lit(0.0)),
        }
    totals = {"inv_last": sc.inv_last(), "inv_months": sc.inv_months(), "tiene_productos_inversion": investment_holder()}
    return rows.withColumns(state).select("mes", *people.columns, *[column.alias(name) for name, column in totals.items()])


def score_runs(frames: Mapping[str, DataFrame], cfg: ScoreConfig = SCORE) -> DataFrame:
    """Score, tier and amounts of every customer in every month's run, each with the run's own statistics."""
    months = run_months(frames)
    if not months:
        return frames[CUSTOMERS].sparkSession.createDataFrame([], RUN_SCHEMA)
    rows = cut_lineage(customers_by_run(frames, months), "customers_by_run")
    customers = rows.where(F.col("mes") == months[0])
    size = customers.count()
    run = F.array_position(F.array(*map(F.lit, months)), F.col("mes")).cast("int") - 1

    def by_run(values: Sequence[float | None]) -> Column:
        """The row's own of one number per run: a lookup, so a row's cost doesn't grow with the runs."""
        return F.get(F.array(*[F.lit(value).cast("double") for value in values]), run)

    # Income and wealth are the same in all runs; only investments change.
    fixed = sc.scale_stats(customers, cfg, size)
    invested = quantile_values(rows.select(run.alias("gid"), sc.nonneg(F.col("inv_last")).alias("v")), len(months), [cfg.scale_p], counts=dict.fromkeys(range(len(months)), size))
    parts = sc.components(fixed, cfg)
    greatest = [invested[(i, cfg.scale_p)] or 0.0 for i in range(len(months))]
    share = F.least(F.log1p(sc.nonneg(F.col("inv_last"))) / by_run([math.log1p(q) if q > 0 else None for q in greatest]), F.lit(1.0))
    parts["c_inv_last"] = F.when(by_run(greatest) > 0, share).otherwise(0.0) * F.lit(cfg.w_inv_last)
    scored = rows.select("*", sc.score_from_components(parts).alias("score_adopcion"))
    amount = sc.potential_amount(F.col("score_adopcion"), cfg).alias("amount")
    # Written once: cuts, tiers and capped amounts each refer to the score many times.
    raw = cut_lineage(scored.select(ID, "mes", "tiene_productos_inversion", "score_adopcion", amount), "scores_by_run")

    pairs = F.array(F.struct((2 * run).alias("gid"), F.col("score_adopcion").alias("v")), F.struct((2 * run + 1).alias("gid"), F.col("amount").alias("v")))
    groups = 2 * len(months)
    cuts = quantile_values(raw.select(F.inline(pairs)), groups, [cfg.tier_mid_p, cfg.tier_high_p, cfg.cap_p], counts=dict.fromkeys(range(groups), size))
    cut = lambda first, p: by_run([cuts[(gid, p)] for gid in range(first, groups, 2)])
    tier = sc.tier(F.col("score_adopcion"), cut(0, cfg.tier_high_p), cut(0, cfg.tier_mid_p))
    capped = sc.cap(F.col("amount"), cut(1, cfg.cap_p))
    return raw.select(
        ID, "mes", "tiene_productos_inversion", "score_adopcion", tier.alias("segmento_prioridad"),
        capped.alias("monto_potencial_12m"), (capped * F.lit(cfg.conservative)).alias("monto_potencial_12m_conservador"),
    )


def tier_stretches(runs: DataFrame) -> DataFrame:
    """One row per customer and unbroken stretch of runs with the same tier.

    ``hasta`` is NULL while the stretch lasts, and ``tier_anterior`` for a customer's first one. The
    NULL id is one customer. A customer has one row per run, so the windows stay short.
    """
    following = Window.partitionBy(ID).orderBy("mes")
    placed = runs.select(
        ID, "segmento_prioridad", F.col("mes").alias("desde"),
        F.lag("segmento_prioridad").over(following).alias("tier_anterior"), F.lag("mes").over(following).alias("_before"),
    )
    starts = placed.where(F.col("tier_anterior").isNull() | (F.col("tier_anterior") != F.col("segmento_prioridad")))
    until = F.lead("_before").over(Window.partitionBy(ID).orderBy("desde"))
    return starts.select(ID, "segmento_prioridad", "desde", until.alias("hasta"), "tier_anterior")
