"""The risk model as saved tables: scores follow from them, and loading refits nothing."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from txrisk.functions.isolation import average_path_length
from txrisk.operators import features, scaling
from txrisk.plans import jobs, model
from txrisk.schema import FEATURES, KEY
from txrisk.session import read_table


def test_scores_and_node_sizes_follow_from_the_node_table(spark, mid_dir):
    scaled = jobs.scaled_features(spark, mid_dir).toPandas()
    scores = jobs.forest_scores(spark, mid_dir).toPandas().set_index(KEY).score
    samples = jobs.forest_samples(spark, mid_dir).toPandas()
    x, place = scaled[FEATURES].to_numpy(), {k: i for i, k in enumerate(scaled[KEY])}
    depth = np.zeros(len(x))
    trees = jobs.forest_nodes(spark, mid_dir).toPandas().groupby("tree_id")
    for tree, nodes in trees:
        drawn = np.array([place[k] for k in samples[samples.tree_id == tree][KEY]])
        rows = {1: np.arange(len(x))}
        for n in nodes.sort_values("node_id").itertuples():
            here = rows.pop(n.node_id)
            assert np.isin(drawn, here).sum() == n.n_samples
            if np.isnan(n.threshold):
                depth[here] += n.depth + average_path_length(n.n_samples)
            else:
                left = x[here, int(n.feature_idx)] <= n.threshold
                rows[2 * n.node_id], rows[2 * n.node_id + 1] = here[left], here[~left]
    want = 2 ** (-depth / len(trees) / average_path_length(256))
    assert np.allclose(scores[scaled[KEY]].to_numpy(), want, atol=1e-9)


def test_a_loaded_model_grades_alike(spark, mid_dir):
    profiles = features.customer_profile(read_table(spark, mid_dir, "tx_log"), 2)
    fitted = model.fit_risk_model(profiles, num_trees=20)
    path = os.path.join(tempfile.mkdtemp(), "model")
    model.save_model(fitted, path)
    loaded = model.load_model(spark, path)
    assert loaded.scaler == fitted.model.scaler and loaded.cut == fitted.model.cut
    graded = {r[KEY]: r for r in loaded.grade(profiles).collect()}
    assert {k: r.risk_score for k, r in graded.items()} == {r[KEY]: r.risk_score for r in fitted.model.flag(profiles).collect()}
    assert {r.risk_level for r in graded.values() if r.is_anomaly} == {"LOW", "MEDIUM", "HIGH"}
    one = profiles.limit(1)
    assert [*loaded.grade(one).collect()] == [graded[one.first()[KEY]]]
    assert scaling.clean_features(profiles).count() == len(graded)


def test_delivered_customers_are_graded_by_the_saved_model(spark, small_dir):
    rows = jobs.saved_model_run(spark, small_dir).collect()
    assert all(r.total_transactions >= 2 and (r.is_anomaly == 1) == (r.risk_score > 0) == (r.risk_level != "NORMAL") for r in rows)


def test_a_restart_goes_on_with_the_first_model(spark, mid_dir):
    tx = read_table(spark, mid_dir, "tx_log")
    path = os.path.join(tempfile.mkdtemp(), "model")
    first, longer = (features.customer_profile(tx.where(f"step <= {n}")) for n in (200, 744))
    before = model.fitted_once(path, spark, lambda: model.fit_risk_model(first, num_trees=10))
    after = model.fitted_once(path, spark, lambda: model.fit_risk_model(longer, num_trees=10))
    unchanged = first.intersect(longer)
    assert unchanged.count() > 0
    scores = [{r[KEY]: r.score for r in m.flag(unchanged).collect()} for m in (before, after)]
    assert scores[0] == scores[1]
    assert model.fit_risk_model(longer, num_trees=10).model.cut != after.cut
