"""Each job against its SQL statement of the same question, run by DuckDB."""

from __future__ import annotations

import pytest

from tests.sql_check import assert_same
from txrisk.operators import evaluate, features, patterns, reports, risk, scaling
from txrisk.plans import jobs
from txrisk.sources import feed, profile_imports

CASES = [
    ("customer_features", jobs.customer_features, features.CUSTOMER_FEATURES_SQL, ["nameOrig"], True),
    ("frequent_customer_features", jobs.frequent_customer_features, features.FREQUENT_CUSTOMER_FEATURES_SQL, ["nameOrig"], False),
    ("customer_features_float32", jobs.customer_features_float32, features.CUSTOMER_FEATURES_FLOAT32_SQL, ["nameOrig"], False),
    ("active_customers", jobs.active_customers, features.ACTIVE_CUSTOMERS_SQL, ["nameOrig"], False),
    ("active_transactions", jobs.active_transactions, features.ACTIVE_TRANSACTIONS_SQL, None, False),
    ("customer_labels", jobs.customer_labels, features.CUSTOMER_LABELS_SQL, ["nameOrig"], False),
    ("ingest_profile", jobs.ingest_profile, features.INGEST_PROFILE_SQL, None, False),
    ("profile_ranking", jobs.profile_ranking, features.PROFILE_RANKING_SQL, ["nameOrig"], False),
    ("dedupe_transactions", jobs.dedupe_transactions, feed.DEDUPE_TRANSACTIONS_SQL, ["tx_id"], False),
    ("quarantine_transactions", jobs.quarantine_transactions, feed.QUARANTINE_TRANSACTIONS_SQL, ["tx_id"], False),
    ("store_transactions", jobs.store_transactions, feed.STORE_TRANSACTIONS_SQL, None, False),
    ("invalid_value_audit", jobs.invalid_value_audit, scaling.INVALID_VALUE_AUDIT_SQL, None, False),
    ("clean_features", jobs.clean_features, scaling.CLEAN_FEATURES_SQL, ["nameOrig"], False),
    ("scaler_stats", jobs.scaler_stats, scaling.SCALER_STATS_SQL, ["feature"], False),
    ("scaled_features", jobs.scaled_features, scaling.SCALED_FEATURES_SQL, ["nameOrig"], False),
    ("scaled_diagnostics", jobs.scaled_diagnostics, scaling.SCALED_DIAGNOSTICS_SQL, None, False),
    ("stand_in_scores", jobs.stand_in_scores, scaling.STAND_IN_SCORES_SQL, ["nameOrig"], False),
    ("latest_imported_profiles", jobs.latest_imported_profiles, profile_imports.LATEST_IMPORTED_PROFILES_SQL, ["nameOrig"], False),
    ("import_value_audit", jobs.import_value_audit, profile_imports.IMPORT_VALUE_AUDIT_SQL, None, False),
    ("clean_imported_profiles", jobs.clean_imported_profiles, profile_imports.CLEAN_IMPORTED_PROFILES_SQL, ["nameOrig"], False),
    ("scale_imported_profiles", jobs.scale_imported_profiles, profile_imports.SCALE_IMPORTED_PROFILES_SQL, ["nameOrig"], False),
    ("anomaly_flags", jobs.anomaly_flags, risk.ANOMALY_FLAGS_SQL, ["nameOrig"], False),
    ("risk_thresholds", jobs.risk_thresholds, risk.RISK_THRESHOLDS_SQL, None, False),
    ("risk_levels", jobs.risk_levels, risk.RISK_LEVELS_SQL, ["nameOrig"], False),
    ("ranked_alerts", jobs.ranked_alerts, risk.RANKED_ALERTS_SQL, ["nameOrig"], False),
    ("top_alerts", jobs.top_alerts, risk.TOP_ALERTS_SQL, ["rank"], False),
    ("labelled_customers", jobs.labelled_customers, evaluate.LABELLED_CUSTOMERS_SQL, ["nameOrig"], False),
    ("alert_precision", jobs.alert_precision, evaluate.ALERT_PRECISION_SQL, None, False),
    ("risk_summary", jobs.risk_summary, evaluate.RISK_SUMMARY_SQL, None, False),
    ("contamination_sweep", jobs.contamination_sweep, evaluate.CONTAMINATION_SWEEP_SQL, ["contamination"], False),
    ("score_histogram", jobs.score_histogram, reports.SCORE_HISTOGRAM_SQL, ["is_anomaly", "bin"], False),
    ("frequency_volume", jobs.frequency_volume, reports.FREQUENCY_VOLUME_SQL, ["nameOrig"], False),
    ("cashout_box_stats", jobs.cashout_box_stats, reports.CASHOUT_BOX_STATS_SQL, ["is_anomaly"], False),
    ("smurfing_senders", jobs.smurfing_senders, patterns.SMURFING_SENDERS_SQL, ["nameOrig"], False),
    ("balance_reconciliation", jobs.balance_reconciliation, patterns.BALANCE_RECONCILIATION_SQL, ["account"], False),
    ("feature_correlation", jobs.feature_correlation, reports.FEATURE_CORRELATION_SQL, ["feature_a", "feature_b"], False),
]


@pytest.mark.parametrize("name,job,sql,key,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, mid_dir, name, job, sql, key, ordered):
    assert_same(job(spark, mid_dir), mid_dir, sql, key=key, ordered=ordered, rel=1e-7, abs_=1e-7)
