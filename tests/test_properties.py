"""Laws the jobs must keep whatever the data: row counts, ranges, monotone tiers, layout
independence and a hold-out that never leaks into fitted statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import oracle
from propensa.config import ID
from propensa.operators import prep
from propensa.operators.base import customer_base
from propensa.operators.labels import stratified_split, with_proxy_label
from propensa.operators.scoring import score_base
from propensa.plans.base import open_sources
from propensa.plans.modeling import feature_columns
from propensa.storage import cut_lineage


@pytest.fixture(scope="module")
def frames(spark, odd):
    return open_sources(spark, odd)


@pytest.fixture(scope="module")
def scored(spark, frames):
    base = cut_lineage(customer_base(frames), "prop_base")
    return cut_lineage(with_proxy_label(score_base(base).scored), "prop_scored")


def test_one_row_per_customer(frames, scored):
    ids = frames["clientes"].select(ID).distinct().count()
    assert scored.count() == ids
    assert scored.groupBy(ID).count().where(F.col("count") > 1).count() == 0


def test_score_range_and_non_investor_ceiling(scored):
    row = scored.agg(
        F.min("score_adopcion").alias("lo"),
        F.max("score_adopcion").alias("hi"),
        F.max(F.when(F.col("tiene_productos_inversion") == 0, F.col("score_adopcion"))).alias("non_inv"),
        F.min("monto_potencial_12m").alias("amount"),
    ).first()
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0
    assert row["non_inv"] <= 0.62 + 1e-12
    assert row["amount"] >= 0.0


def test_tiers_monotone_in_score(scored):
    order = {"Baja": 0, "Media": 1, "Alta": 2}
    rows = scored.select("score_adopcion", "segmento_prioridad").collect()
    ranked = [order[r[1]] for r in sorted(rows, key=lambda r: r[0])]
    assert ranked == sorted(ranked)


def test_base_unchanged_by_repartitioning(spark, frames):
    shuffled = {name: df.repartition(7) for name, df in frames.items()}
    a = oracle.spark_frame(customer_base(frames))
    b = oracle.spark_frame(customer_base(shuffled))
    oracle.assert_same(a, b, keys=[ID])


def test_split_is_disjoint_complete_and_exact(scored):
    split = stratified_split(scored)
    rows = split.select(ID, "target_proxy", "conjunto").collect()
    assert len(rows) == scored.count()
    assert {r["conjunto"] for r in rows} <= {"train", "test"}
    ids = [r[ID] for r in rows]
    assert len(ids) == len(set(ids))
    test = [r for r in rows if r["conjunto"] == "test"]
    assert len(test) == math.ceil(0.25 * len(rows))
    again = {r[ID]: r["conjunto"] for r in stratified_split(scored.repartition(5)).collect()}
    assert again == {r[ID]: r["conjunto"] for r in rows}


def test_test_rows_never_change_fitted_statistics(scored):
    split = stratified_split(scored)
    num, cat = feature_columns(split)
    train = split.where(F.col("conjunto") == "train")
    fitted = prep.fit_features(train, num, cat)
    # Scramble every feature of the test rows: the statistics must not move.
    is_test = F.col("conjunto") == "test"

    def scrub(c: str):
        if c in num:
            return F.when(is_test, F.lit(123456.0)).otherwise(F.col(c)).alias(c)
        if c in cat:
            return F.when(is_test, F.lit("zz-test")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    scrambled = split.select(*[scrub(c) for c in split.columns])
    refitted = prep.fit_features(scrambled.where(F.col("conjunto") == "train"), num, cat)
    learned = lambda model: (model.medians, model.scales, model.modes, sorted(map(tuple, model.categories.collect())))
    assert learned(refitted) == learned(fitted)
