"""The whole job from delivered lines: every output written, rerun replaces them."""

from __future__ import annotations

import os
import tempfile

from txrisk.plans.full_run import run_risk_job
from txrisk.schema import RESULT_COLUMNS
from txrisk.sources import csv_lines

OUTPUTS = [
    "file_check", "rejected_files", "transactions", "load_summary", "profiles", "forest_nodes", "results_csv",
    "alerts_csv", "metrics", "summary", "report_score_histogram", "report_top_alerts",
    "report_frequency_volume", "report_cashout_box", "report_correlation",
]


def test_full_run_outputs(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/tx_csv_lines.parquet")
    out = os.path.join(tempfile.mkdtemp(), "run")
    first = run_risk_job(lines, out, num_trees=20)
    assert all(os.path.isdir(os.path.join(out, o)) for o in OUTPUTS)
    results = {r["nameOrig"]: r for r in first.results.collect()}
    loaded = csv_lines.CsvDelivery(lines).loaded()
    senders = {r["nameOrig"] for r in loaded.select("nameOrig").where("nameOrig IS NOT NULL").distinct().collect()}
    assert set(results) == senders
    assert first.results.columns == RESULT_COLUMNS
    alerts = first.alerts.collect()
    assert len(alerts) == sum(1 for r in results.values() if r["is_anomaly"] == 1)
    assert [a["risk_score"] for a in alerts] == sorted((a["risk_score"] for a in alerts), reverse=True)
    summary = first.summary.first()
    assert summary["n_customers"] == len(results) and summary["n_alerts"] == len(alerts)
    assert first.metrics.first()["n_alerts"] == len(alerts)
    again = run_risk_job(lines, out, num_trees=20)
    assert sorted(tuple(r) for r in again.results.collect()) == sorted(tuple(r) for r in results.values())
