"""Clusters and hard negatives of small made-up vectors against plain brute force."""

from __future__ import annotations

import itertools
from hashlib import sha256

import numpy as np
import pytest

from txrisk.llm import centroids, hard_negatives
from txrisk.llm.vectors import products

SCHEMA = "vec_id long, embedding array<float>, label int, vectors string, rank string"
NAN, INF = float("nan"), float("inf")


def vectors(n: int, width: int, groups: int, spread: float) -> list[list[float]]:
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(groups, width))
    return (middles[rng.integers(groups, size=n)] + spread * rng.normal(size=(n, width))).astype(np.float32).tolist()


def odd_rows(width: int) -> list[tuple]:
    whole = [0.5] * width
    bad = [None, [], whole[1:], [None, *whole[1:]], [NAN, *whole[1:]], [INF, *whole[1:]]]
    return [(10_000 + i, v, 1, "v", None) for i, v in enumerate(bad)]


def clusters_by_hand(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict[int, tuple]:
    x = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int)
    first = sorted(range(len(rows)), key=lambda i: sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:k]
    middles = x[first].copy()
    for n in range(rounds + 1):
        far = ((x[:, None] - middles[None]) ** 2).sum(2)
        nearest = far.argmin(1)
        if n < rounds:
            for c in set(nearest.tolist()):
                middles[c] = x[nearest == c].sum(0) // (nearest == c).sum()
    distance = far.min(1)
    return {
        i: (c, d, distance[nearest == c].sum(), distance.sum(), sha256(",".join(map(str, middles[c])).encode()).hexdigest())
        for (i, _), c, d in zip(rows, nearest.tolist(), distance.tolist(), strict=True)
    }


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_equal_plain_rounds(spark, spread):
    rows = list(enumerate(vectors(900, 64, 6, spread)))
    rows += [(2000 + i, rows[0][1]) for i in range(300)]  # a third of all rows are copies of one
    table = spark.createDataFrame([(i, v, 0, "", None) for i, v in rows] + odd_rows(64), SCHEMA)
    found = {r.vec_id: tuple(r)[1:] for r in centroids.cluster_vectors(table).collect()}
    assert found == clusters_by_hand(rows, centroids.CLUSTERS, centroids.ROUNDS)


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in centroids.cluster_vectors(table).collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
    with pytest.raises(OverflowError):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>"))


def test_neighbours_on_the_curve_are_neighbours():
    for width, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=width)))
        keys = centroids.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_boxes_skip_only_centroids_that_lose():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (8, 5))
    low = middles[rng.integers(8, size=200)] + rng.integers(-50, 50, (200, 5))
    high = low + rng.integers(0, 200, low.shape)
    possible = centroids.candidates(low, high, middles)
    assert possible.any(1).all() and possible.mean() < 0.5
    for _ in range(50):
        inside = rng.integers(low, high + 1)
        nearest = ((inside[:, None] - middles[None]) ** 2).sum(2).argmin(1)
        assert possible[np.arange(200), nearest].all()


def negatives_by_hand(rows: list[tuple[int, list[float], int]], every: int) -> set[tuple]:
    width = max(len(v) for _, v, _ in rows)
    x = np.floor(256 * np.array([v + [0.0] * (width - len(v)) for _, v, _ in rows])).astype(int)
    out = set()
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % every == 0:
            scored = sorted((-int(x[a] @ x[i]), other, own) for i, (other, _, own) in enumerate(rows) if other != anchor)
            for ps, positive, _ in [s for s in scored if s[2] == label][:5]:
                below = [(ns, n) for ns, n, own in scored if own != label and 80 * -ps <= 100 * -ns <= 100 * -ps][:5]
                out |= {(anchor, positive, rank, n, -ps, -ns) for rank, (ns, n) in enumerate(below, 1)}
    return out


@pytest.mark.parametrize(("spread", "batch"), [(0.1, 8192), (1.0, 8192), (1.0, 16)])
def test_hard_negatives_equal_a_full_search(spark, spread, batch):
    rows = [(i, v, i * i % 4) for i, v in enumerate(vectors(800, 12, 9, spread))]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(300)]  # ties: a large group of copies
    rows += [(5000, [1.0, 2.0], 1), (5001, [0.0] * 12, 1)]
    odd = [r for r in odd_rows(12) if r[1] != [] and r[1] != [0.5] * 11] + [(None, [0.5] * 12, 1, "", None), (7000, [0.5] * 12, None, "", None)]
    table = spark.createDataFrame([(*r, "", None) for r in rows] + [(*r, "", None) for r in rows[:50]] + odd, SCHEMA)
    found = hard_negatives.hard_negatives(table.repartition(5), anchor_every=20, batch=batch).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == negatives_by_hand(rows, 20)


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (2, [], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table).count() == hard_negatives.hard_negatives(table.limit(0)).count() == 0


def test_tight_clusters_end_their_walk_early():
    rng = np.random.default_rng(2)
    middles = 1000 * np.eye(8, dtype=int)
    x = middles[np.arange(8000) % 8] + rng.integers(-20, 20, (8000, 8))
    ids, anchors = np.arange(8000), slice(0, 64)
    compared = 0

    class Counted(hard_negatives.Search):
        def enter(self, *found):
            nonlocal compared
            compared += 1
            super().enter(*found)

    none = np.full((64, 1), hard_negatives.NO_LIMIT)
    state = Counted(ids[anchors], np.zeros(64, int), x[anchors], -none, none, same_label=True, keep=5)
    state.see(ids, np.zeros(8000, int), x)
    best = products(x[anchors], x)
    best[np.arange(64), np.arange(64)] = -1
    assert (state.scores[:, 0] == -np.sort(-best, axis=1)[:, :5]).all()
    assert compared < len(state.members) * 8000 / hard_negatives.STRIDE / 2
