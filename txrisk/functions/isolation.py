"""Isolation tree kernels: grow one tree from its sample, walk rows down a forest.

Pure NumPy, no Spark: these run inside ``applyInPandas`` (one call per tree)
and ``mapInPandas`` (one call per Arrow batch). Every random draw is the MD5
digest of "seed:tree:node", so any engine can replay a fit.

Algorithm (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008): at a node,
pick a feature uniformly among those not constant there and a threshold
uniformly between its minimum and maximum; rows with value <= threshold go
left (node 2i), the rest right (2i + 1). A node is a leaf at the depth limit,
with one row, or when all its rows are identical. A row's path length is its
leaf's depth plus c(leaf size), the mean depth of an unsuccessful search in a
binary search tree of that size.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

EULER_GAMMA = 0.5772156649


def average_path_length(m: float) -> float:
    """c(m): 0 for m <= 1, 1 for m = 2, else 2(ln(m - 1) + gamma) - 2(m - 1)/m."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def depth_limit(sample_size: int) -> int:
    """ceil(log2(sample size)), 0 for a single row."""
    return int(math.ceil(math.log2(sample_size))) if sample_size > 1 else 0


def node_draws(seed: int, tree_id: int, node_id: int) -> tuple[float, float]:
    """Two uniform numbers in [0, 1) for a node: the feature and the threshold draw.

    They are the first and second 13 hex digits (52 bits each) of
    md5("seed:tree:node"), divided by 16**13.
    """
    digest = hashlib.md5(f"{seed}:{tree_id}:{node_id}".encode()).hexdigest()
    scale = float(16**13)
    return int(digest[:13], 16) / scale, int(digest[13:26], 16) / scale


def grow_tree(x: np.ndarray, tree_id: int, seed: int, max_depth: int, decimals: int = 6) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x`` (m x d), whose values have ``decimals`` places.

    Thresholds lie halfway between two such values, so a value and its rounded form
    always fall on the same side.

    Returns (node_id, depth, n_samples, feature_idx or None, threshold or None)
    for every node, breadth first.
    """
    nodes = []
    frontier = [(1, np.arange(x.shape[0]))]
    while frontier:
        nxt = []
        for node_id, rows in frontier:
            depth = node_id.bit_length() - 1
            n = int(rows.size)
            if depth >= max_depth or n <= 1:
                nodes.append((node_id, depth, n, None, None))
                continue
            sub = x[rows]
            lo = sub.min(axis=0)
            hi = sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if varying.size == 0:
                nodes.append((node_id, depth, n, None, None))
                continue
            u_feature, u_threshold = node_draws(seed, tree_id, node_id)
            f = int(varying[min(int(u_feature * varying.size), varying.size - 1)])
            steps = 10.0**decimals
            first, last = np.rint(lo[f] * steps), np.rint(hi[f] * steps) - 1
            drawn = np.floor((lo[f] + u_threshold * (hi[f] - lo[f])) * steps)
            threshold = (min(max(drawn, first), last) + 0.5) / steps
            left = sub[:, f] <= threshold
            nodes.append((node_id, depth, n, f, float(threshold)))
            nxt.append((2 * node_id, rows[left]))
            nxt.append((2 * node_id + 1, rows[~left]))
        frontier = nxt
    return nodes


class ForestArrays:
    """A fitted forest as dense per-tree arrays indexed by node id.

    ``feature[t, i]`` is -1 at a leaf; ``path[t, i]`` is a leaf's depth plus
    c(leaf size). Sized (trees, 2 ** (max_depth + 1)): a bound fixed by the
    sample size, never by the data.
    """

    def __init__(self, num_trees: int, max_depth: int, sample_size: int):
        width = 2 ** (max_depth + 1)
        self.max_depth = max_depth
        self.sample_size = sample_size
        self.feature = np.full((num_trees, width), -1, dtype=np.int32)
        self.threshold = np.zeros((num_trees, width), dtype=np.float64)
        self.path = np.zeros((num_trees, width), dtype=np.float64)

    def add(self, tree: int, node: int, depth: int, n: int, feature, threshold) -> None:
        if feature is None:
            self.path[tree, node] = depth + average_path_length(n)
        else:
            self.feature[tree, node] = feature
            self.threshold[tree, node] = threshold

    def parts(self) -> dict:
        """Plain arrays and numbers, for shipping to tasks.

        Each feature's thresholds are numbered in order, so that a node is one integer: the
        number of its threshold, then its feature in the lowest ``bits``. Nodes are kept by
        level, tree after tree. A leaf above the last level sends every row to the left
        and hands its path length down.
        """
        trees, dims = len(self.feature), max(int(self.feature.max()) + 1, 1)
        bits = max((dims - 1).bit_length(), 1)
        thresholds = [np.unique(self.threshold[self.feature == f]) for f in range(dims)]
        nodes = np.full(self.feature.shape, np.iinfo(np.int32).max >> bits << bits, dtype=np.int32)
        for f, ordered in enumerate(thresholds):
            here = self.feature == f
            nodes[here] = np.searchsorted(ordered, self.threshold[here]) << bits | f
        path = self.path.copy()
        for level in range(self.max_depth):
            first, end = 2**level, 2 ** (level + 1)
            leaf = self.feature[:, first:end] < 0
            path[:, 2 * first : 2 * end : 2][leaf] = path[:, first:end][leaf]
        return {
            "trees": trees,
            "bits": bits,
            "thresholds": thresholds,
            "levels": [nodes[:, 2**level : 2 ** (level + 1)].ravel() for level in range(self.max_depth)],
            "path": path[:, 2**self.max_depth :].ravel(),
            "sample_size": self.sample_size,
        }

    def score(self, x: np.ndarray) -> np.ndarray:
        return score_rows(self.parts(), x)


#: Rows that descend the trees together: so few that their places in all trees stay in the processor's cache.
BLOCK_ROWS = 128


def score_rows(parts: dict, x: np.ndarray) -> np.ndarray:
    """Anomaly score 2^(-mean path length / c(sample size)) of each row of ``x``.

    A value goes right where more thresholds of its feature lie below it than below the
    node's own. Memory beyond the scores is one integer for each value and that of one
    block of rows.
    """
    if parts["sample_size"] <= 1:
        return np.full(len(x), 0.5)
    below = np.empty((len(x), len(parts["thresholds"])), dtype=np.int32)
    for f, ordered in enumerate(parts["thresholds"]):
        number = np.where(np.isnan(x[:, f]), 0, np.searchsorted(ordered, x[:, f]))
        below[:, f] = number << parts["bits"] | f
    mean_path = np.empty(len(x))
    for first in range(0, len(x), BLOCK_ROWS):
        mean_path[first : first + BLOCK_ROWS] = _mean_path(parts, below[first : first + BLOCK_ROWS])
    return np.power(2.0, -mean_path / average_path_length(parts["sample_size"]))


def _mean_path(parts: dict, below: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees.

    All rows descend all trees together, one level per step. A node's children stand at
    twice its place in the next level, and one further.
    """
    shape = (len(below), parts["trees"])
    values, row = below.ravel(), np.arange(len(below))[:, None] * below.shape[1]
    place = np.tile(np.arange(parts["trees"]), (len(below), 1))
    node, value = np.empty(shape, np.int32), np.empty(shape, np.int32)
    at, right = np.empty(shape, np.int64), np.empty(shape, bool)
    for level in parts["levels"]:
        level.take(place, out=node, mode="clip")
        np.bitwise_and(node, (1 << parts["bits"]) - 1, out=at)
        at += row
        values.take(at, out=value, mode="clip")
        np.greater(value, node, out=right)
        place += place
        place += right
    return parts["path"].take(place).sum(axis=1) / parts["trees"]
