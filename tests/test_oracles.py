"""Jobs compared row for row with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

import oracle
from propensa.plans import base, history, modeling, quality, scoring, sources
from propensa.plans import sql_catalog

SQL = sql_catalog.all_sql()

JOBS = {
    "load_sources": base.load_sources_report,
    "sql_over_sources": sources.sql_over_sources,
    "customer_base": base.customer_base,
    "scored_base": base.scored_base,
    "ledger_feature_rollup": base.ledger_feature_rollup,
    "subproduct_balances": base.subproduct_balances,
    "customer_feature_join": base.customer_feature_join,
    "exact_quantiles": scoring.exact_quantiles,
    "score_components": scoring.score_components,
    "tier_mix_by_segment": scoring.tier_mix_by_segment,
    "dashboard_cube": scoring.dashboard_cube,
    "top_customers_by_score": scoring.top_customers_by_score,
    "proxy_label": modeling.proxy_label,
    "stratified_split": modeling.stratified_split_job,
    "one_hot_encode": modeling.one_hot_encode,
    "ranking_comparison": modeling.ranking_comparison,
    "ml_segment_summary": modeling.ml_segment_summary,
    "orphan_ledger_ids": quality.orphan_ledger_ids,
    "ledger_repeated_rows": quality.ledger_repeated_rows,
    "late_ledger_rows": quality.late_ledger_rows,
    "last_date_conflicts": quality.last_date_conflicts,
    "ledger_balance_quantiles": quality.ledger_balance_quantiles,
    "customer_base_as_of": history.customer_base_as_of,
    "source_quality_profile": quality.source_quality_profile,
    "leakage_check": modeling.leakage_check,
    "tier_migration": history.tier_migration,
}
ORDERED = {"top_customers_by_score", "ml_segment_summary", "ranking_comparison"}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    source_dir = f"{data_root}/{folder}"
    got = oracle.spark_frame(JOBS[name](spark, source_dir))
    want = oracle.duck_frame(oracle.duck(source_dir), SQL[name])
    oracle.assert_same(got, want, ordered=name in ORDERED)
