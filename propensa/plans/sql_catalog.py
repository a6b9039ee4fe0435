"""Reference SQL of each job that a SQL query can state exactly, by job name."""

from __future__ import annotations

from propensa.plans import base_sql as b
from propensa.plans import followup_sql as f
from propensa.plans import modeling_sql as m
from propensa.plans import quality_sql as q
from propensa.plans import scoring_sql as s
from propensa.plans.sources import HOLDINGS_BY_SEGMENT_SQL


def all_sql() -> dict[str, str]:
    return {
        "load_sources": q.LOAD_SOURCES_SQL,
        "sql_over_sources": HOLDINGS_BY_SEGMENT_SQL,
        "customer_dedup": q.CUSTOMER_DEDUP_SQL,
        "income_estimate": q.INCOME_ESTIMATE_SQL,
        "balance_profile": q.BALANCE_PROFILE_SQL,
        "active_months": q.ACTIVE_MONTHS_SQL,
        "subproduct_balances": q.SUBPRODUCT_BALANCES_SQL,
        "latest_balance": q.LATEST_BALANCE_SQL,
        "ledger_feature_rollup": q.LEDGER_FEATURE_ROLLUP_SQL,
        "customer_feature_join": b.CUSTOMER_FEATURE_JOIN_SQL,
        "zero_fill": b.ZERO_FILL_SQL,
        "customer_base": b.CUSTOMER_BASE_SQL,
        "financial_capacity": b.FINANCIAL_CAPACITY_SQL,
        "holding_flags": b.HOLDING_FLAGS_SQL,
        "product_usage_flags": s.PRODUCT_USAGE_FLAGS_SQL,
        "investment_totals": s.INVESTMENT_TOTALS_SQL,
        "exact_quantiles": s.EXACT_QUANTILES_SQL,
        "attach_thresholds": s.ATTACH_THRESHOLDS_SQL,
        "log_p95_scale": s.LOG_P95_SCALE_SQL,
        "traction_ratio": s.TRACTION_RATIO_SQL,
        "adoption_score": s.ADOPTION_SCORE_SQL,
        "score_components": s.SCORE_COMPONENTS_SQL,
        "priority_tiers": s.PRIORITY_TIERS_SQL,
        "potential_amount": s.POTENTIAL_AMOUNT_SQL,
        "winsorize_amount": s.WINSORIZE_AMOUNT_SQL,
        "conservative_scenario": s.CONSERVATIVE_SCENARIO_SQL,
        "scored_base": b.SCORED_BASE_SQL,
        "segment_summary": b.SEGMENT_SUMMARY_SQL,
        "csv_sink": b.SEGMENT_SUMMARY_SQL,
        "proxy_label": s.PROXY_LABEL_SQL,
        "label_thresholds": s.LABEL_THRESHOLDS_SQL,
        "ml_adjusted_amount": s.ML_ADJUSTED_AMOUNT_SQL,
        "ml_segment_summary": s.ML_SEGMENT_SUMMARY_SQL,
        "population_kpis": s.POPULATION_KPIS_SQL,
        "tier_mix_by_segment": s.TIER_MIX_BY_SEGMENT_SQL,
        "amount_by_tier_and_segment": s.AMOUNT_BY_TIER_AND_SEGMENT_SQL,
        "dashboard_cube": s.DASHBOARD_CUBE_SQL,
        "top_customers_by_score": s.TOP_CUSTOMERS_BY_SCORE_SQL,
        "label_by_tier": s.LABEL_BY_TIER_SQL,
        "product_family_mix": s.PRODUCT_FAMILY_MIX_SQL,
        "roc_auc": s.ROC_AUC_SQL,
        "average_precision": s.AVERAGE_PRECISION_SQL,
        "top_decile_metrics": s.TOP_DECILE_METRICS_SQL,
        "f1_at_threshold": s.F1_AT_THRESHOLD_SQL,
        "ranking_comparison": s.RANKING_COMPARISON_SQL,
        "feature_selection": m.FEATURE_SELECTION_SQL,
        "stratified_split": m.STRATIFIED_SPLIT_SQL,
        "balanced_class_weights": m.BALANCED_CLASS_WEIGHTS_SQL,
        "median_impute": m.MEDIAN_IMPUTE_SQL,
        "std_scale": m.STD_SCALE_SQL,
        "mode_impute": m.MODE_IMPUTE_SQL,
        "one_hot_encode": m.ONE_HOT_ENCODE_SQL,
        "orphan_ledger_ids": q.ORPHAN_LEDGER_IDS_SQL,
        "duplicate_customer_records": q.DUPLICATE_CUSTOMER_RECORDS_SQL,
        "last_date_conflicts": q.LAST_DATE_CONFLICTS_SQL,
        "ledger_repeated_rows": q.LEDGER_REPEATED_ROWS_SQL,
        "late_ledger_rows": q.LATE_LEDGER_ROWS_SQL,
        "monthly_ledger_totals": q.MONTHLY_LEDGER_TOTALS_SQL,
        "ledger_balance_quantiles": q.LEDGER_BALANCE_QUANTILES_SQL,
        "customer_base_as_of": q.CUSTOMER_BASE_AS_OF_SQL,
        "source_quality_profile": q.SOURCE_QUALITY_PROFILE_SQL,
        "leakage_check": s.LEAKAGE_CHECK_SQL,
        "tier_migration": s.TIER_MIGRATION_SQL,
        "potential_vs_captured": f.POTENTIAL_VS_CAPTURED_SQL,
        "weight_sensitivity": f.WEIGHT_SENSITIVITY_SQL,
        "investor_retention": f.INVESTOR_RETENTION_SQL,
        "feature_drift": f.FEATURE_DRIFT_SQL,
    }
