"""Every batch job against its independent DuckDB reference, on the small and the odd tables."""

import pytest

from churnwise.plans import batch, batch_sql, live, live_sql, modelling, modelling_sql
from tests.helpers import duckdb_frame, same_rows

CASES = {
    "clean_transactions": (batch.clean_transactions, batch_sql.CLEAN_TRANSACTIONS_SQL),
    "return_lines": (batch.return_lines, batch_sql.RETURN_LINES_SQL),
    "matched_returns": (batch.matched_returns, batch_sql.MATCHED_RETURNS_SQL),
    "bought_together": (batch.bought_together, batch_sql.BOUGHT_TOGETHER_SQL),
    "retention_offers": (batch.retention_offers, batch_sql.RETENTION_OFFERS_SQL),
    "return_rates": (batch.return_rates, batch_sql.RETURN_RATES_SQL),
    "return_rates_until_cutoff": (batch.return_rates_until_cutoff, batch_sql.RETURN_RATES_UNTIL_CUTOFF_SQL),
    "data_profile": (batch.data_profile, batch_sql.DATA_PROFILE_SQL),
    "customer_features": (batch.customer_features, batch_sql.CUSTOMER_FEATURES_SQL),
    "customer_features_leak_free": (batch.customer_features_leak_free, batch_sql.CUSTOMER_FEATURES_LEAK_FREE_SQL),
    "class_balance": (batch.class_balance, batch_sql.CLASS_BALANCE_SQL),
    "top_countries": (batch.top_countries, batch_sql.TOP_COUNTRIES_SQL),
    "staged_transactions": (batch.staged_transactions, batch_sql.STAGED_TRANSACTIONS_SQL),
    "customer_segments": (batch.customer_segments, batch_sql.CUSTOMER_SEGMENTS_SQL),
    "revenue_at_risk_mart": (batch.revenue_at_risk_mart, batch_sql.REVENUE_AT_RISK_MART_SQL),
    "segment_migration": (batch.segment_migration, batch_sql.SEGMENT_MIGRATION_SQL),
    "top_flat_risk_by_segment": (batch.top_flat_risk_by_segment, batch_sql.TOP_FLAT_RISK_BY_SEGMENT_SQL),
    "mart_segment_churn": (batch.mart_segment_churn, batch_sql.MART_SEGMENT_CHURN_SQL),
    "warehouse_data_tests": (batch.warehouse_data_tests, batch_sql.WAREHOUSE_DATA_TESTS_SQL),
    "publish_warehouse": (batch.publish_warehouse, batch_sql.PUBLISH_WAREHOUSE_SQL),
    "monthly_revenue": (batch.monthly_revenue, batch_sql.MONTHLY_REVENUE_SQL),
    "behaviour_segments": (batch.behaviour_segments, batch_sql.BEHAVIOUR_SEGMENTS_SQL),
    "churn_by_behaviour_segment": (batch.churn_by_behaviour_segment, batch_sql.CHURN_BY_BEHAVIOUR_SEGMENT_SQL),
    "return_value_points": (batch.return_value_points, batch_sql.RETURN_VALUE_POINTS_SQL),
    "cohort_counts": (batch.cohort_counts, batch_sql.COHORT_COUNTS_SQL),
    "cohort_retention": (batch.cohort_retention, batch_sql.COHORT_RETENTION_SQL),
    "cohort_matrix": (batch.cohort_matrix, batch_sql.COHORT_MATRIX_SQL),
    "incremental_features_refresh": (batch.incremental_features_refresh, batch_sql.CUSTOMER_FEATURES_SQL),
    "repurchase_curves": (batch.repurchase_curves, batch_sql.REPURCHASE_CURVES_SQL),
    "feature_matrix": (modelling.feature_matrix, modelling_sql.FEATURE_MATRIX_SQL),
    "live_ingest_audit": (live.live_ingest_audit, live_sql.LIVE_INGEST_AUDIT_SQL),
    "live_late_lines": (live.live_late_lines, live_sql.LIVE_LATE_LINES_SQL),
    "live_dedup": (live.live_dedup, live_sql.LIVE_DEDUP_SQL),
    "live_hourly_revenue": (live.live_hourly_revenue, live_sql.LIVE_HOURLY_REVENUE_SQL),
    "live_customer_upsert": (live.live_customer_upsert, live_sql.LIVE_CUSTOMER_UPSERT_SQL),
    "live_sessions": (live.live_sessions, live_sql.LIVE_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    directory = request.getfixturevalue(folder)
    job, sql = CASES[name]
    ok, message = same_rows(job(spark, directory).toPandas(), duckdb_frame(sql, directory))
    assert ok, message
