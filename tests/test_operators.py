"""Single-operator cases worked by hand."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensa.operators import prep
from propensa.operators.labels import stratified_split, holdout_quotas
from propensa.operators.reports import top_customers
from propensa.operators.quantiles import exact_quantiles, quantile_values, stack_columns
from propensa.operators.scoring import cap, log_scale, ml_amounts, potential_amount, tier


def _col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_exact_quantile_interpolates(spark):
    df = _col(spark, [1.0, 2.0, 4.0, 8.0, 100.0])
    q = exact_quantiles(df, ["x"], [0.95, 0.5, 0.0, 1.0])
    assert q[("x", 0.95)] == pytest.approx(81.6)
    assert q[("x", 0.5)] == 4.0
    assert q[("x", 0.0)] == 1.0 and q[("x", 1.0)] == 100.0


def test_exact_quantile_skips_nulls_and_counts_repeats(spark):
    df = _col(spark, [None, 3.0, 3.0, 3.0, 10.0])
    q = exact_quantiles(df, ["x"], [0.5, 0.9])
    assert q[("x", 0.5)] == 3.0
    assert q[("x", 0.9)] == pytest.approx(3.0 + 0.7 * 7.0)


def test_exact_quantile_empty_is_null(spark):
    df = _col(spark, [None, None])
    assert exact_quantiles(df, ["x"], [0.5])[("x", 0.5)] is None


def test_log_scale_examples(spark):
    df = _col(spark, [1.0, 2.0, 4.0, 8.0, 100.0])
    q = exact_quantiles(df, ["x"], [0.95])[("x", 0.95)]
    got = [r[0] for r in df.select(log_scale(F.col("x"), q)).collect()]
    assert got == pytest.approx([0.157033, 0.248892, 0.364620, 0.497784, 1.0], abs=1e-6)


def test_log_scale_degenerate_is_zero(spark):
    df = _col(spark, [None, -5.0, 0.0, 0.0])
    q = exact_quantiles(df.select(F.greatest(F.coalesce("x", F.lit(0.0)), F.lit(0.0)).alias("x")), ["x"], [0.95])
    got = [r[0] for r in df.select(log_scale(F.col("x"), q[("x", 0.95)])).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0]


def test_tiers_by_thresholds(spark):
    df = _col(spark, [float(i) for i in range(1, 21)])
    q = exact_quantiles(df, ["x"], [0.95, 0.80])
    assert q[("x", 0.80)] == pytest.approx(16.2) and q[("x", 0.95)] == pytest.approx(19.05)
    rows = df.select("x", tier(F.col("x"), q[("x", 0.95)], q[("x", 0.80)]).alias("t")).collect()
    tiers = {r["x"]: r["t"] for r in rows}
    assert tiers[20.0] == "Alta"
    assert all(tiers[float(i)] == "Media" for i in (17, 18, 19))
    assert all(tiers[float(i)] == "Baja" for i in range(1, 17))


def test_constant_column_is_all_high(spark):
    df = _col(spark, [0.5] * 7)
    q = exact_quantiles(df, ["x"], [0.95, 0.80])
    got = {r[0] for r in df.select(tier(F.col("x"), q[("x", 0.95)], q[("x", 0.80)])).collect()}
    assert got == {"Alta"}


def test_potential_and_conservative_amount(spark):
    df = spark.createDataFrame(
        [(1000.0, 100000.0, 5000.0, 0.5)], "ingreso_disponible_mensual double, riqueza_neta double, inv_last double, s double"
    )
    amount = potential_amount(F.col("s"))
    row = df.select(amount.alias("a"), (amount * 0.30).alias("c")).first()
    assert row["a"] == pytest.approx(2520.0) and row["c"] == pytest.approx(756.0)


def test_winsorize_caps_at_own_p99(spark):
    df = _col(spark, [1.0, 2.0, 4.0, 8.0, 100.0])
    q = exact_quantiles(df, ["x"], [0.99])[("x", 0.99)]
    got = sorted(r[0] for r in df.select(cap(F.col("x"), q)).collect())
    assert got[:4] == [1.0, 2.0, 4.0, 8.0] and got[4] == pytest.approx(96.32)


def test_ml_adjusted_amount(spark):
    df = spark.createDataFrame([(2520.0, 0.8)], "m double, p double")
    adj, cons = ml_amounts(F.col("m"), F.col("p"))
    row = df.select(adj.alias("a"), cons.alias("c")).first()
    assert row["a"] == pytest.approx(2192.4) and row["c"] == pytest.approx(657.72)


def test_split_quotas_and_membership(spark):
    rows = [(i, 1 if i < 20 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "numero_id long, target_proxy int")
    out = stratified_split(df).groupBy("target_proxy", "conjunto").count().collect()
    counts = {(r["target_proxy"], r["conjunto"]): r["count"] for r in out}
    assert counts[(0, "test")] == 20 and counts[(1, "test")] == 5
    assert counts[(0, "train")] == 60 and counts[(1, "train")] == 15


def test_split_takes_the_first_of_each_class_in_key_order(spark):
    rows = [(i * 7919 - 5000, 1 if i % 3 == 0 else 0) for i in range(5000)] + [(None, 1)]
    df = spark.createDataFrame(rows, "numero_id long, target_proxy int")
    key = lambda i: hashlib.md5(("42" if i is None else f"42:{i}").encode()).hexdigest()
    quotas = holdout_quotas({c: sum(r[1] == c for r in rows) for c in (0, 1)}, 0.25)
    wanted = {i for c in (0, 1) for i in sorted((i for i, own in rows if own == c), key=key)[: quotas[c]]}
    found = stratified_split(df).collect()
    assert {r.numero_id for r in found if r.conjunto == "test"} == wanted and len(found) == len(rows)
    assert len(wanted) == math.ceil(0.25 * len(rows))


def test_split_of_a_single_row_and_of_none(spark):
    df = spark.createDataFrame([(5, 1)], "numero_id long, target_proxy int")
    assert [r.conjunto for r in stratified_split(df).collect()] == ["test"]
    assert stratified_split(df.limit(0)).collect() == []


def test_top_customers_with_ties_and_missing_values(spark):
    rows = [(i, float(i // 2)) for i in range(100)] + [(None, 49.0), (200, None)]
    df = spark.createDataFrame(rows, "numero_id long, score double").repartition(7)
    assert [r.numero_id for r in top_customers(df, "score", 4).collect()] == [98, 99, None, 96]
    assert len(top_customers(df, "score", 500).collect()) == 102


def test_largest_remainder():
    assert holdout_quotas({0: 3, 1: 3, 2: 1}, 0.25) == {0: 1, 1: 1, 2: 0}
    assert sum(holdout_quotas({0: 7, 1: 6}, 0.25).values()) == 4


def test_median_scale_mode_and_one_hot(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0, "b"), (2.0, 3.0, 5.0, "a"), (4.0, 1.0, 5.0, "c"), (8.0, 3.0, 5.0, None), (None, 1.0, 5.0, "a")],
        "m double, s1 double, s2 double, c string",
    )
    med = prep.fit_medians(df.where(F.col("m").isNotNull() | F.col("m").isNull()), ["m"])
    assert med["m"] == 3.0
    scales = prep.fit_scales(spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "s1 double, s2 double"), ["s1", "s2"], {})
    assert scales == {"s1": 1.0, "s2": 1.0}
    modes = prep.fit_modes(spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "c string"), ["c"])
    assert modes["c"] == "a"
    train = spark.createDataFrame([("a",), ("b\x1fc",), ("d",), (None,)], "c string")
    fm = prep.fit_features(train, [], ["c"])
    assert sorted(map(tuple, fm.categories.collect())) == [("c", "a", 0), ("c", "b\x1fc", 1), ("c", "d", 2)]
    applied = fm.transform(spark.createDataFrame([(1, "a"), (2, "b\x1fc"), (3, "zz"), (4, None)], "numero_id long, c string"))
    got = {r["numero_id"]: r["features"] for r in applied.select("numero_id", fm.features()).collect()}
    assert got == {1: [1.0, 0.0, 0.0], 2: [0.0, 1.0, 0.0], 3: [0.0, 0.0, 0.0], 4: [1.0, 0.0, 0.0]}
    assert {r["numero_id"]: r["vec"].toArray().tolist() for r in fm.with_vector(applied).collect()} == got


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target_proxy int")
    w = prep.class_weights(df)
    assert w[0] == (3, pytest.approx(2 / 3)) and w[1] == (1, 2.0)


def test_quantile_refinement_matches_direct(spark):
    import random

    rnd = random.Random(11)
    values = [float(rnd.choice([0, 0, 0, rnd.randint(-50, 5000)])) for _ in range(4000)]
    df = _col(spark, values)
    probs = [0.0, 0.1, 0.5, 0.7, 0.75, 0.8, 0.9, 0.95, 0.99, 1.0]
    long_df = stack_columns(df, ["x"])
    direct = quantile_values(long_df, 1, probs)
    refined = quantile_values(long_df, 1, probs, max_direct=64)
    s = sorted(values)
    for p in probs:
        pos = p * (len(s) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        want = s[lo] + (s[hi] - s[lo]) * (pos - lo)
        assert direct[(0, p)] == pytest.approx(want, abs=1e-9)
        assert refined[(0, p)] == direct[(0, p)]


def penalised_gradient(fit, numbers, places, sizes, y, w):
    """The objective's slope at the fitted coefficients, the intercept's last."""
    starts = numbers.shape[1] + np.cumsum([0, *sizes])[:-1]
    slots = starts + places
    p = 1 / (1 + np.exp(-(numbers @ fit.coefficients[: numbers.shape[1]] + fit.coefficients[slots].sum(1) + fit.intercept)))
    miss = w * (p - y)
    grad = np.bincount(slots.ravel(), np.repeat(miss, len(sizes)), len(fit.coefficients)) + fit.coefficients
    grad[: numbers.shape[1]] += numbers.T @ miss
    return np.append(grad, miss.sum())
