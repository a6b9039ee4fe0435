"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

import oracle
from propensa.plans import quality, scoring

PROBS = (0.70, 0.75, 0.80, 0.90, 0.95, 0.99)


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = {(r["columna"], r["p"]): r["valor"] for r in scoring.approx_quantiles(spark, sf001).collect()}
    totals = scoring._totals(spark, sf001)
    for col in scoring.QUANTILE_COLUMNS:
        values = sorted(r[0] for r in totals.select(col).collect() if r[0] is not None)
        n = len(values)
        for p in PROBS:
            v = approx[(col, p)]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            assert lo <= hi, f"{col} {p}: {v} is not a value of the column"
            target = p * (n - 1)
            nearest = min(abs(k - target) for k in (lo, hi, min(max(round(target), lo), hi)))
            assert nearest <= 0.001 * n, (col, p, v)


def test_approx_tiers_agree_with_exact_outside_the_cut_band(spark, sf001):
    exact = {r["numero_id"]: (r["score_adopcion"], r["segmento_prioridad"]) for r in scoring.priority_tiers(spark, sf001).collect()}
    approx = {r["numero_id"]: r["segmento_prioridad"] for r in scoring.approx_priority_tiers(spark, sf001).collect()}
    n = len(exact)
    moved = sum(1 for k, (_, t) in exact.items() if approx[k] != t)
    assert moved <= 0.002 * n + 10
    order = {"Baja": 0, "Media": 1, "Alta": 2}
    ranked = sorted(exact.items(), key=lambda kv: kv[1][0])
    tiers = [order[approx[k]] for k, _ in ranked]
    assert tiers == sorted(tiers)


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    approx = {(r["ledger"], r["mes"]): r for r in quality.approx_active_customers(spark, sf001).collect()}
    exact = oracle.spark_frame(quality.monthly_ledger_totals(spark, sf001))
    for row in exact.itertuples():
        a = approx[(row.ledger, None if row.mes is None or row.mes != row.mes else row.mes)]
        assert a["filas"] == row.filas
        assert abs(a["clientes_aprox"] - row.clientes) <= max(2, 0.05 * row.clientes)
