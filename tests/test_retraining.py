"""Models fitted together by week against models fitted one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from txrisk.plans import model, retraining
from txrisk.schema import KEY
from txrisk.session import read_table


def test_every_week_equals_a_separate_fit(spark, mid_dir):
    tx = read_table(spark, mid_dir, "tx_log")
    profiles = retraining.weekly_profiles(tx).persist()
    report = {r.week: r for r in retraining.weekly_retraining(tx).collect()}
    weeks = sorted(r.week for r in profiles.select("week").distinct().collect())
    assert sorted(report) == weeks[1:] == [2, 3, 4, 5]
    together = retraining.fit_models(profiles, "week", num_trees=30)
    assert sorted(together) == weeks
    for week in weeks[:2]:
        alone = model.fit_risk_model(profiles.where(F.col("week") == week), num_trees=30).model
        assert together[week].scaler == alone.scaler and together[week].cut == alone.cut
        both = [m.forest.nodes.sort_values(["tree_id", "node_id"], ignore_index=True).astype(float) for m in (together[week], alone)]
        assert both[0].equals(both[1])
    first, second = (model.fit_risk_model(profiles.where(F.col("week") == w)).model for w in (1, 2))
    for week, kind, m in ((2, "fresh", first), (2, "frozen", first), (3, "fresh", second), (3, "frozen", first)):
        flagged = m.flag(profiles.where(F.col("week") == week)).where("is_anomaly = 1").collect()
        hits = sum(r.is_real_fraud for r in flagged)
        assert (report[week][f"{kind}_alerts"], report[week][f"{kind}_hits"]) == (len(flagged), hits)
        assert report[week][f"{kind}_precision"] == (hits / len(flagged) if flagged else None)
    assert report[3].n_customers == profiles.where("week = 3").select(KEY).distinct().count()
    assert report[3].n_fraud == profiles.where("week = 3 AND is_real_fraud = 1").count()


def test_one_week_or_none_has_no_report(spark, mid_dir):
    tx = read_table(spark, mid_dir, "tx_log")
    assert retraining.weekly_retraining(tx.where("step <= 168")).count() == retraining.weekly_retraining(tx.limit(0)).count() == 0
