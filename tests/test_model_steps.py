"""Scaling, quantiles, cut, tiers, evaluation and reports on small invented inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from txrisk.functions.quantiles import exact_quantiles
from txrisk.operators import approx, evaluate, reports, risk, scaling

INF = float("inf")
NAN = float("nan")


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_audit_and_clean_treat_null_nan_and_inf_as_invalid(spark):
    df = frame(spark, [("a", None), ("b", NAN), ("c", INF), ("d", -INF), ("e", 2.0)], "nameOrig string, x double")
    audit = scaling.invalid_value_audit(df, ["x"]).first()
    assert (audit["n_customers"], audit["n_nan"], audit["n_inf"]) == (5, 2, 2)
    clean = {r["nameOrig"]: r["x"] for r in scaling.clean_features(df, ["x"]).collect()}
    assert clean == {"a": 0.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": 2.0}


def test_scaler_population_deviation_and_constants(spark):
    df = frame(spark, [("a", 1.0, 7.0), ("b", 3.0, 7.0)], "nameOrig string, x double, y double")
    sc = scaling.fit_scaler(df, ["x", "y"])
    assert sc.mean == (2.0, 7.0) and sc.std == (1.0, 0.0) and sc.constant == (False, True)
    assert sc.scale == (1.0, 1.0)
    out = {r["nameOrig"]: (r["x"], r["y"]) for r in sc.transform(df).collect()}
    assert out == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_constant_columns_over_many_partitions_stay_constant(spark):
    # 200 constant columns k * 0.013, 49 rows each, spread over 7 partitions.
    cols = [f"c{k}" for k in range(1, 201)]
    rows = [tuple([f"r{i}"] + [k * 0.013 for k in range(1, 201)]) for i in range(49)]
    df = spark.createDataFrame(rows, "nameOrig string, " + ", ".join(f"{c} double" for c in cols)).repartition(7)
    sc = scaling.fit_scaler(df, cols)
    assert all(sc.constant) and set(sc.scale) == {1.0}
    corr = reports.feature_correlation(df, cols[:3]).collect()
    assert all(r["corr"] is None for r in corr)


def test_scaled_diagnostics_of_two_constant_features(spark):
    rng = random.Random(1)
    feats = [f"f{i}" for i in range(11)]
    rows = [tuple([f"r{i}"] + [rng.random() for _ in range(9)] + [5.0, 5.0]) for i in range(300)]
    df = spark.createDataFrame(rows, "nameOrig string, " + ", ".join(f"{f} double" for f in feats))
    scaled = scaling.fit_scaler(df, feats).transform(df)
    d = scaling.scaled_diagnostics(scaled, feats).first()
    assert d["n_rows"] == 300 and d["n_features"] == 11
    assert d["mean"] == pytest.approx(0.0, abs=1e-9)
    assert d["std"] == pytest.approx(math.sqrt(9 / 11), rel=1e-6)


@pytest.mark.parametrize("n", [1, 2, 5, 47, 1000, 30001])
def test_exact_quantiles_match_numpy_linear(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.standard_exponential(n) * 10, 3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got_n, got = exact_quantiles(df, "v", probs, buckets=16, collect_limit=500)
    assert got_n == n
    want = np.quantile(values, probs, method="linear")
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_exact_quantiles_with_heavy_ties(spark):
    values = [1.0] * 5000 + [2.0] * 3 + [3.0] * 4000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    _, got = exact_quantiles(df, "v", [0.25, 0.555, 0.9], buckets=4, collect_limit=100)
    assert got == pytest.approx(list(np.quantile(values, [0.25, 0.555, 0.9])))


def flags_of(spark, scores):
    df = spark.createDataFrame([(f"C{i:03d}", float(s)) for i, s in enumerate(scores)], "nameOrig string, score double")
    return risk.anomaly_flags(df)


def test_cut_flags_ceil_share_without_ties(spark):
    flags = flags_of(spark, range(47))
    assert flags.where("is_anomaly = 1").count() == math.ceil(46 * 0.01)
    assert flags.where("is_anomaly = 0 AND risk_score > 0").count() == 0


def test_all_equal_scores_flag_nothing(spark):
    flags = flags_of(spark, [0.5] * 30)
    assert flags.where("is_anomaly = 1").count() == 0
    levels = risk.with_risk_levels(flags).collect()
    assert {r["risk_level"] for r in levels} == {"NORMAL"}
    p = evaluate.alert_precision(flags.withColumn("is_real_fraud", flags.is_anomaly * 0)).first()
    assert (p["precision"], p["n_alerts"], p["n_true_positives"]) == (None, 0, 0)


def levels_for(spark, flagged_scores):
    rows = [(f"A{i}", float(s), 1) for i, s in enumerate(flagged_scores)] + [("N0", -1.0, 0)]
    df = spark.createDataFrame(rows, "nameOrig string, risk_score double, is_anomaly int")
    return {r["nameOrig"]: r["risk_level"] for r in risk.with_risk_levels(df).collect()}


def test_tiers_inclusive_and_tied(spark):
    got = levels_for(spark, [1, 2, 3, 4, 5])
    assert [got[f"A{i}"] for i in range(5)] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]
    got = levels_for(spark, [1, 2, 3, 3, 3])
    assert [got[f"A{i}"] for i in range(5)] == ["LOW", "MEDIUM", "HIGH", "HIGH", "HIGH"]
    assert levels_for(spark, [0.2])["A0"] == "HIGH"
    assert got["N0"] == "NORMAL"


def test_summary_reports_empty_tiers(spark):
    df = spark.createDataFrame([("a", 0.1, 1, "HIGH"), ("b", -1.0, 0, "NORMAL")],
                               "nameOrig string, risk_score double, is_anomaly int, risk_level string")
    s = evaluate.risk_summary(df).first()
    assert tuple(s) == (2, 1, 1, 0.5, 1, 0, 0)


def test_histogram_densities(spark):
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 0.5, 0), ("c", 1.0, 0), ("d", 3.0, 1)],
                               "nameOrig string, risk_score double, is_anomaly int")
    h = {(r["is_anomaly"], r["bin"]): r for r in reports.score_histogram(df, bins=2).collect()}
    assert (h[(0, 1)]["n"], h[(0, 2)]["n"]) == (1, 2)
    assert h[(0, 1)]["density"] == pytest.approx(2 / 3) and h[(0, 2)]["density"] == pytest.approx(4 / 3)
    assert (h[(1, 1)]["lo"], h[(1, 2)]["hi"]) == (2.5, 3.5)
    assert sum(r["density"] * (r["hi"] - r["lo"]) for k, r in h.items() if k[0] == 1) == pytest.approx(1.0)


def test_box_statistics(spark):
    prof = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                                 "nameOrig string, cashout_ratio double")
    flags = prof.selectExpr("nameOrig", "0 AS is_anomaly")
    b = reports.cashout_box_stats(prof, flags).first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 4.0, 1)
    a = reports.approx_cashout_box_stats(prof, flags).first()
    assert a["n"] == 5 and a["q1"] <= a["median"] <= a["q3"]


def test_correlation_never_fails(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, -1.0, 5.0), ("b", 2.0, 4.0, -2.0, 5.0), ("c", 3.0, 6.0, -3.0, 5.0)],
                               "nameOrig string, x double, y double, z double, k double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in reports.feature_correlation(df, ["x", "y", "z", "k"]).collect()}
    assert got[("y", "x")] == pytest.approx(1.0)
    assert got[("z", "x")] == pytest.approx(-1.0)
    assert got[("k", "x")] is None
    assert len(got) == 6


def test_correlation_over_many_batches_with_missing_and_large_values(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(25_000, 3))
    # b is large with small differences; batches differ in their means, as a rises with the row number.
    values = pd.DataFrame({"a": base[:, 0] + np.arange(25_000) / 5_000, "b": 1e9 + base[:, 0] + base[:, 1], "c": base[:, 2] - base[:, 1]})
    for i, name in enumerate("abc"):
        values.loc[rng.random(25_000) < 0.1 * (i + 1), name] = None
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in values.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in reports.feature_correlation(df, ["a", "b", "c"]).collect()}
    want = values.assign(b=values.b - 1e9).corr()  # an exact difference
    assert got == {(x, y): pytest.approx(want.loc[x, y], abs=1e-9) for x, y in (("b", "a"), ("c", "a"), ("c", "b"))}
    assert "Generate" not in reports.feature_correlation(df, ["a", "b", "c"])._jdf.queryExecution().toString()


def test_correlation_takes_nan_for_a_value(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (float("nan"), 3.0, 1.0), (3.0, 5.0, 1.0)], "x double, y double, z double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in reports.feature_correlation(df, ["x", "y", "z"]).collect()}
    assert math.isnan(got[("y", "x")]) and got[("z", "x")] is None and got[("z", "y")] is None


def test_short_label(spark):
    df = spark.createDataFrame([("C123456789", 1.0, 1, "HIGH"), ("C12", 0.5, 1, "LOW")],
                               "nameOrig string, risk_score double, is_anomaly int, risk_level string")
    top = [tuple(r) for r in risk.top_alerts(df, 20).collect()]
    assert top == [(1, "...456789", "C123456789", 1.0, "HIGH"), (2, "...C12", "C12", 0.5, "LOW")]


def test_approx_cut_within_rank_error(spark):
    rng = random.Random(3)
    scores = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([(f"c{i}", s) for i, s in enumerate(scores)], "nameOrig string, score double")
    cut = approx.approx_alert_cut(df).first()["cut"]
    below = sum(1 for s in scores if s <= cut)
    assert abs(below - 0.99 * len(scores)) <= 0.001 * len(scores) + 1


def test_approx_unique_destinations_error_bounds(spark):
    rows = []
    for c in range(60):
        k = 1 + c * 37
        rows += [(f"C{c}", f"D{d}") for d in range(k)] + [(f"C{c}", "D0")]
    df = spark.createDataFrame(rows, "nameOrig string, nameDest string")
    got = {r["nameOrig"]: r["approx_unique_destinations"] for r in approx.approx_unique_destinations(df).collect()}
    errs = [(got[f"C{c}"] - (1 + c * 37)) / (1 + c * 37) for c in range(60)]
    assert max(abs(e) for e in errs) <= 0.25
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05


def test_alert_feature_drivers(spark):
    from txrisk.operators.drivers import alert_feature_drivers

    rows = [("a", 1.0, 10.0, 5.0, 1, 0.3, "HIGH"), ("b", 3.0, 10.0, 5.0, 0, -0.1, "NORMAL"),
            ("c", 2.0, 40.0, None, 1, 0.1, "LOW")]
    df = spark.createDataFrame(rows, "nameOrig string, x double, y double, k double, is_anomaly int, "
                                     "risk_score double, risk_level string")
    sc = scaling.fit_scaler(scaling.clean_features(df, ["x", "y", "k"]), ["x", "y", "k"])
    got = {(r["nameOrig"], r["driver_rank"]): r for r in alert_feature_drivers(df, sc, top=2).collect()}
    assert set(got) == {("a", 1), ("a", 2), ("c", 1), ("c", 2)}
    assert got[("c", 1)]["feature"] == "y" and got[("c", 1)]["value"] == 40.0
    assert abs(got[("a", 1)]["z"]) >= abs(got[("a", 2)]["z"])
    assert got[("c", 2)]["feature"] == "k" and got[("c", 2)]["value"] is None


def test_cut_on_half_a_million_distinct_scores(spark):
    scores = spark.range(499953).selectExpr("CAST(id AS STRING) AS nameOrig", "CAST((id * 7919) % 499953 AS DOUBLE) AS score")
    flags = risk.anomaly_flags(scores)
    assert flags.where("is_anomaly = 1").count() == 5000
    n, (median, q01) = exact_quantiles(scores, "score", [0.5, 0.01])
    assert n == 499953 and median == 249976.0 and q01 == pytest.approx(0.01 * 499952)
