"""Physical plans: filters reach the scan, only needed columns are read, no pairwise joins."""

from __future__ import annotations

import re

from txrisk.operators import features
from txrisk.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scan_is_pruned_and_filtered(spark, small_dir):
    tx = spark.read.parquet(f"{small_dir}/tx_log.parquet")
    plan = plan_of(features.customer_profile(tx))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = sorted(c.split("#")[0] for c in scan.split(","))
    assert cols == sorted(["type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest"])
    assert "PushedFilters: [IsNotNull(nameOrig)]" in plan


def test_no_pairwise_joins_in_model_and_reports(spark, small_dir):
    for job in (jobs.risk_results, jobs.scaled_diagnostics, jobs.feature_correlation, jobs.csv_ingest_profile,
                jobs.frequency_volume, jobs.alert_precision):
        plan = plan_of(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
