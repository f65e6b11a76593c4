"""Approximate queries on the sf0.01 tables stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np

from txrisk.plans import jobs


def test_approx_unique_destinations_bounds(spark, mid_dir):
    approx = {r["nameOrig"]: r for r in jobs.approx_unique_destinations(spark, mid_dir).collect()}
    exact = {r["nameOrig"]: r for r in jobs.customer_features(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    errs = []
    for k, e in exact.items():
        assert approx[k]["total_transactions"] == e["total_transactions"]
        if e["unique_destinations"]:
            err = (approx[k]["approx_unique_destinations"] - e["unique_destinations"]) / e["unique_destinations"]
            assert abs(err) <= 0.25
            errs.append(err)
        else:
            assert approx[k]["approx_unique_destinations"] == 0
    assert math.sqrt(sum(x * x for x in errs) / len(errs)) <= 0.05


def test_approx_cut_and_thresholds_bounds(spark, mid_dir):
    cut_rows = jobs.approx_alert_cut(spark, mid_dir).collect()
    scores = np.array([r["score"] for r in cut_rows])
    n = len(scores)
    cut = cut_rows[0]["cut"]
    assert abs((scores <= cut).sum() - 0.99 * n) <= 0.001 * n + 1
    exact_alerts = jobs.anomaly_flags(spark, mid_dir).where("is_anomaly = 1").count()
    assert abs(sum(r["is_anomaly"] for r in cut_rows) - exact_alerts) <= 0.001 * n + 2

    flagged = np.sort([r["risk_score"] for r in jobs.anomaly_flags(spark, mid_dir).where("is_anomaly = 1").collect()])
    t = jobs.approx_risk_thresholds(spark, mid_dir).first()
    m = len(flagged)
    assert t["n_alerts"] == m and t["low"] <= t["high"]
    for value, p in ((t["low"], 0.25), (t["high"], 0.75)):
        lo = np.searchsorted(flagged, value, side="left")
        hi = np.searchsorted(flagged, value, side="right")
        target = (m - 1) * p
        assert min(abs(lo - target), abs(hi - 1 - target)) <= 0.01 * m + 1


def test_approx_box_stats_bounds(spark, mid_dir):
    exact = {r["is_anomaly"]: r for r in jobs.cashout_box_stats(spark, mid_dir).collect()}
    approx = {r["is_anomaly"]: r for r in jobs.approx_cashout_box_stats(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for cls, e in exact.items():
        a = approx[cls]
        assert a["n"] == e["n"] and a["q1"] <= a["median"] <= a["q3"]
        assert math.isclose(a["iqr"], a["q3"] - a["q1"])
