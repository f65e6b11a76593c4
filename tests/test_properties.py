"""Properties over generated scores: tiers partition and rise with risk; histograms integrate to 1."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txrisk.operators import reports, risk

ORDER = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}

scores = st.lists(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=60
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores, contamination=st.sampled_from([0.01, 0.1, 0.3]))
def test_tiers_partition_and_rise_with_score(spark, values, contamination):
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate(values)], "nameOrig string, score double")
    levels = risk.with_risk_levels(risk.flag_with_cut(df, risk.contamination_cut(df, contamination))).collect()
    assert len(levels) == len(values)
    flagged = [r for r in levels if r["is_anomaly"] == 1]
    assert all((r["risk_level"] == "NORMAL") == (r["is_anomaly"] == 0) for r in levels)
    assert all(r["risk_score"] > 0 for r in flagged)
    ranked = sorted(flagged, key=lambda r: r["risk_score"])
    assert all(ORDER[a["risk_level"]] <= ORDER[b["risk_level"]] for a, b in zip(ranked, ranked[1:]))
    if len(flagged) == 1:
        assert flagged[0]["risk_level"] == "HIGH"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores, flags=st.lists(st.integers(0, 1), min_size=60, max_size=60), bins=st.sampled_from([1, 3, 50]))
def test_histogram_counts_and_densities(spark, values, flags, bins):
    rows = [(f"c{i}", float(v), flags[i]) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "nameOrig string, risk_score double, is_anomaly int")
    hist = reports.score_histogram(df, bins=bins).collect()
    for cls in {r[2] for r in rows}:
        part = [h for h in hist if h["is_anomaly"] == cls]
        size = sum(1 for r in rows if r[2] == cls)
        assert len(part) == bins
        assert sum(h["n"] for h in part) == size
        assert sum(h["density"] * (h["hi"] - h["lo"]) for h in part) == pytest.approx(1.0)
