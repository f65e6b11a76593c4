"""Contributions of features to forest scores against all orders of learning them."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from txrisk.functions import isolation, shapley
from txrisk.plans import jobs
from txrisk.schema import FEATURES, KEY


def small_forest(trees: int, features: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for tree in range(trees):
        x = np.round(rng.normal(size=(24, features)), 6)
        x[:, -1] = 1.0  # never split on
        rows += [(tree, *node) for node in isolation.grow_tree(x, tree, seed, 5)]
    return pd.DataFrame(rows, columns=["tree_id", "node_id", "depth", "n_samples", "feature_idx", "threshold"])


def mean_path(nodes: pd.DataFrame, row: np.ndarray, known: frozenset) -> float:
    by_id = {(n.tree_id, n.node_id): n for n in nodes.itertuples()}

    def walk(tree: int, node: int) -> float:
        n = by_id[tree, node]
        if pd.isna(n.threshold):
            return n.depth + isolation.average_path_length(n.n_samples)
        if n.feature_idx in known:
            return walk(tree, 2 * node + int(row[int(n.feature_idx)] > n.threshold))
        return sum(by_id[tree, child].n_samples / n.n_samples * walk(tree, child) for child in (2 * node, 2 * node + 1))

    return float(np.mean([walk(tree, 1) for tree in nodes.tree_id.unique()]))


@pytest.mark.parametrize("features", [1, 2, 5])
def test_contributions_equal_all_orders(features):
    nodes = small_forest(6, features, features)
    x = np.round(np.random.default_rng(9).normal(size=(4, features)) * 2, 6)
    found = shapley.path_contributions(shapley.leaf_table(nodes, features), x)
    for row, own in zip(x, found, strict=True):
        falls = defaultdict(list)
        for order in permutations(range(features)):
            for i, f in enumerate(order):
                before, after = frozenset(order[:i]), frozenset(order[: i + 1])
                falls[f].append(mean_path(nodes, row, before) - mean_path(nodes, row, after))
        assert own == pytest.approx([np.mean(falls[f]) for f in range(features)], abs=1e-12)
        assert own[-1] == 0


def test_alert_contributions_add_up_to_the_score(spark, small_dir):
    run = jobs.FeedRun(spark, small_dir)
    nodes, psi = run.fit.nodes.toPandas(), run.fit.model.forest.sample_size
    nothing_known = mean_path(nodes, np.zeros(len(FEATURES)), frozenset())
    alerts = {r[KEY]: r for r in run.forest_flags.where("is_anomaly = 1").collect()}
    found = jobs.alert_explanations(spark, small_dir).collect()
    assert len(found) == len(alerts) * len(FEATURES)
    for name, alert in alerts.items():
        own = {r.feature: r for r in found if r[KEY] == name}
        assert {f: r.value for f, r in own.items()} == {f: alert[f] for f in FEATURES}
        path = nothing_known - sum(r.contribution for r in own.values())
        assert 2 ** (-path / isolation.average_path_length(psi)) == pytest.approx(alert.score, abs=1e-12)
