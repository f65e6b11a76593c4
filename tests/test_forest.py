"""The isolation forest: sample laws, tree laws, planted outliers, reproducibility."""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.functions import isolation
from txrisk.operators import forest
from txrisk.plans.model import fit_risk_model

FEATS = [f"f{i}" for i in range(3)]


def cluster_with_outliers(spark, n=1000, outliers=5, partitions=4):
    rng = random.Random(11)
    rows = [(f"c{i:05d}", rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(n)]
    rows += [(f"o{i}", 40.0 + i, -35.0, 50.0 - i) for i in range(outliers)]
    return spark.createDataFrame(rows, "nameOrig string, f0 double, f1 double, f2 double").repartition(partitions)


def test_average_path_length_constants():
    assert isolation.average_path_length(1) == 0.0
    assert isolation.average_path_length(2) == 1.0
    assert isolation.average_path_length(3) == pytest.approx(1.207392, abs=1e-6)
    assert isolation.average_path_length(256) == pytest.approx(10.244771, abs=1e-6)


def fit(spark, df, trees=50, psi=64, method="xxhash64"):
    n = df.count()
    samples = forest.draw_tree_samples(df, n, trees, psi, 42, method)
    size = forest.sample_size(n, psi)
    nodes = forest.fit_forest(samples, size, 42, FEATS)
    return samples, forest.FittedForest.from_nodes(nodes, trees, size)


def test_sample_and_tree_laws(spark):
    df = cluster_with_outliers(spark)
    samples, fitted = fit(spark, df)
    per_tree = {r["tree_id"]: r["count"] for r in samples.groupBy("tree_id").count().collect()}
    assert per_tree == {t: 64 for t in range(50)}
    assert samples.select("tree_id", "nameOrig").distinct().count() == 50 * 64
    nodes = fitted.nodes
    for t, tree in nodes.groupby("tree_id"):
        by_id = tree.set_index("node_id")
        leaves = tree[tree["feature_idx"].isna()]
        assert leaves["n_samples"].sum() == 64
        assert tree["depth"].max() <= math.ceil(math.log2(64))
        assert len(tree) == 2 * len(leaves) - 1
        for nid, row in by_id.iterrows():
            if not np.isnan(row["feature_idx"]):
                assert by_id.loc[2 * nid, "n_samples"] + by_id.loc[2 * nid + 1, "n_samples"] == row["n_samples"]


def test_planted_outliers_rank_first_under_any_partitioning(spark):
    results = []
    for parts in (1, 3, 8):
        df = cluster_with_outliers(spark, partitions=parts)
        _, fitted = fit(spark, df)
        scored = forest.score_rows(df, fitted, FEATS)
        top = [r["nameOrig"] for r in scored.orderBy(F.desc("score"), "nameOrig").limit(5).collect()]
        assert sorted(top) == [f"o{i}" for i in range(5)]
        results.append(sorted((r["nameOrig"], r["score"]) for r in scored.collect()))
    assert results[0] == results[1] == results[2]


def test_identical_rows_score_one_half(spark):
    df = spark.createDataFrame([(f"c{i}", 1.0, 2.0, 3.0) for i in range(40)], "nameOrig string, f0 double, f1 double, f2 double")
    _, fitted = fit(spark, df, trees=10, psi=16)
    scores = {r["score"] for r in forest.score_rows(df, fitted, FEATS).collect()}
    assert len(scores) == 1
    # Every tree is a single leaf of 16 rows: h = c(16), so the score is exactly 0.5.
    assert scores.pop() == pytest.approx(0.5)


def test_md5_sample_can_be_replayed_without_spark(spark):
    df = cluster_with_outliers(spark, n=300, outliers=0)
    samples, _ = fit(spark, df, trees=5, psi=32, method="md5")
    keys = [r["nameOrig"] for r in df.collect()]

    def u(tree, key):
        digest = hashlib.md5(f"42:{tree}:{key}".encode()).hexdigest()
        return int(digest[:13], 16) / 16**13

    for t in range(5):
        want = sorted(sorted(keys, key=lambda k: (u(t, k), k))[:32])
        got = sorted(r["nameOrig"] for r in samples.where(F.col("tree_id") == t).collect())
        assert got == want


def test_fitted_model_scores_training_rows_and_cut(spark):
    rng = random.Random(5)
    feats = ["total_transactions", "avg_amount", "max_amount", "total_amount", "std_amount", "avg_balance_before",
             "avg_balance_delta", "cashout_count", "transfer_count", "cashout_ratio", "unique_destinations"]
    rows = []
    for i in range(500):
        n = rng.randint(1, 5)
        rows.append((f"C{i:04d}", n, rng.uniform(1, 100), rng.uniform(1, 200), rng.uniform(1, 500), 0.0,
                     None if i % 50 == 0 else rng.uniform(0, 10), rng.uniform(-5, 5), rng.randint(0, n), 0, 0.5,
                     rng.randint(1, n)))
    schema = "nameOrig string, " + ", ".join(
        f"{f} {'bigint' if f in ('total_transactions', 'cashout_count', 'transfer_count', 'unique_destinations') else 'double'}"
        for f in feats)
    profile = spark.createDataFrame(rows, schema)
    result = fit_risk_model(profile, num_trees=30, max_samples=64)
    scored = result.scored.collect()
    assert all(0 < r["score"] < 1 for r in scored)
    alerts = sum(1 for r in scored if r["score"] - result.model.cut > 0)
    assert alerts == math.ceil((500 - 1) * 0.01)
    again = result.model.score(profile).collect()
    assert sorted((r["nameOrig"], r["score"]) for r in again) == sorted((r["nameOrig"], r["score"]) for r in scored)


def test_whole_fit_is_identical_under_other_partitionings(spark, small_dir):
    from txrisk.plans.jobs import FeedRun

    runs = []
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for parts, split in [("8", "128MB"), ("3", "128MB"), ("13", "16KB")]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            spark.catalog.clearCache()
            run = FeedRun(spark, small_dir)
            nodes = sorted(tuple(r) for r in run.fit.nodes.collect())
            scores = sorted((r["nameOrig"], r["score"], r["is_anomaly"]) for r in run.forest_flags.collect())
            runs.append((nodes, scores, run.fit.model.cut))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
    assert runs[0] == runs[1] == runs[2]


def test_alert_drivers_cover_every_alert(spark, small_dir):
    from txrisk.plans import jobs

    drivers = jobs.alert_feature_drivers(spark, small_dir).collect()
    alerts = jobs.forest_scores(spark, small_dir).where("is_anomaly = 1").count()
    assert len(drivers) == 3 * alerts
    by_customer = {}
    for r in drivers:
        by_customer.setdefault(r["nameOrig"], []).append(r)
    for rows in by_customer.values():
        rows.sort(key=lambda r: r["driver_rank"])
        assert [r["driver_rank"] for r in rows] == [1, 2, 3]
        assert abs(rows[0]["z"]) >= abs(rows[1]["z"]) >= abs(rows[2]["z"])


def test_trees_draw_uniformly_and_apart_from_each_other(spark):
    n, psi, trees = 6000, 64, 100
    rows = spark.range(n).select(F.format_string("c%05d", "id").alias("nameOrig"), F.col("id").cast("double").alias("f0"))
    drawn = forest.draw_tree_samples(rows, n, trees, psi).toPandas()
    assert drawn.groupby("tree_id").nameOrig.nunique().tolist() == [psi] * trees
    # How often a customer is drawn follows the binomial law; so do the shares of trees that two halves of the table get.
    times = drawn.groupby("nameOrig").size().reindex([f"c{i:05d}" for i in range(n)], fill_value=0)
    p = psi / n
    assert times.var() == pytest.approx(trees * p * (1 - p), rel=0.1)
    assert (times == 0).mean() == pytest.approx((1 - p) ** trees, abs=0.03)
    members = [set(tree) for _, tree in drawn.groupby("tree_id").nameOrig]
    shared = [len(a & b) for i, a in enumerate(members) for b in members[:i]]
    assert np.mean(shared) == pytest.approx(psi * psi / n, rel=0.1)
    assert np.var(shared) == pytest.approx(psi * p * (1 - p), rel=0.2)


def test_scoring_memory_is_that_of_a_few_rows():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((20_000, 3)).round(6)
    trees = isolation.ForestArrays(200, 8, 256)
    for tree in range(200):
        for node in isolation.grow_tree(x[tree * 90 : tree * 90 + 256], tree, 42, 8):
            trees.add(tree, *node)
    tracemalloc.start()
    scores = trees.score(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
    assert scores[777] == trees.score(x[777:778])[0]
    assert trees.score(x[:0]).shape == (0,)


def test_scores_are_those_of_a_walk_node_by_node():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 3)).round(2)
    grown = [(tree, *node) for tree in range(5) for node in isolation.grow_tree(x[tree * 50 : tree * 50 + 32], tree, 42, 5, 2)]
    trees = isolation.ForestArrays(5, 5, 32)
    for tree, *node in grown:
        trees.add(tree, *node)
    nodes = {(tree, node): rest for tree, node, *rest in grown}

    def path(tree: int, row: np.ndarray) -> float:
        at = 1
        while (feature := nodes[tree, at][2]) is not None:
            at = 2 * at + int(row[feature] > nodes[tree, at][3])
        return nodes[tree, at][0] + isolation.average_path_length(nodes[tree, at][1])

    want = [2 ** (-sum(path(tree, row) for tree in range(5)) / 5 / isolation.average_path_length(32)) for row in x]
    assert trees.score(x) == pytest.approx(want, abs=1e-14)
    assert trees.parts()["levels"][3].dtype == np.int32  # a node is one small number, so that all trees stay in the cache


def test_replayable_draws_rank_only_the_smallest_hashes(spark, monkeypatch):
    n, psi, trees = 20_000, 16, 10
    rows = spark.range(n).select(F.format_string("c%05d", "id").alias("nameOrig"), F.col("id").cast("double").alias("f0"))
    ranked = spark.sparkContext.accumulator(0)

    def counted(seed, tree, key, draw=forest.md5_draw):
        @F.udf("double")
        def count(u):
            ranked.add(1)
            return u

        return count(draw(seed, tree, key))

    monkeypatch.setattr(forest, "md5_draw", counted)
    drawn = forest.draw_tree_samples(rows, n, trees, psi, method="md5").toPandas()
    assert ranked.value < n * trees / 50
    keys = [f"c{i:05d}" for i in range(n)]
    for tree in (0, 9):
        first = sorted(keys, key=lambda k: hashlib.md5(f"42:{tree}:{k}".encode()).hexdigest())[:psi]
        assert sorted(drawn[drawn.tree_id == tree].nameOrig) == sorted(first)
