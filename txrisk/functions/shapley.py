"""Exact Shapley values of an isolation forest's mean path length, in NumPy.

When only some features of a row are known, it goes its own way at nodes that split on a
known one; elsewhere both branches count, weighted by the samples they hold. For one
leaf, the chance to end there is then a product over the features on its path: 0 or 1
for a known feature, a fixed share for an unknown one. The Shapley value of such a
product is the integral, over the chance t that any other feature is known, of what
knowing this one changes. The integrand is a polynomial in t, so a few Gauss-Legendre
points give the integral exactly, instead of a sum over all subsets of features.
"""

from __future__ import annotations

import numpy as np

from txrisk.functions.isolation import average_path_length


def leaf_table(nodes, n_features: int) -> dict[str, np.ndarray]:
    """Each leaf of a forest (a frame of its nodes) as a box of feature values.

    ``low`` < value <= ``high`` holds for the rows that reach the leaf, ``share`` is the
    product, by feature, of the shares of samples that took its way, and ``path`` its path
    length divided by the number of trees.
    """
    trees = nodes.tree_id.nunique()
    low, high, share, path = [], [], [], []
    for _, tree in nodes.groupby("tree_id"):
        size = dict(zip(tree.node_id, tree.n_samples, strict=True))
        boxes = {1: (np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))}
        for node in tree.sort_values("node_id").itertuples():
            box = boxes.pop(node.node_id)
            if node.threshold is None or np.isnan(node.threshold):
                for column, part in zip((low, high, share), box, strict=True):
                    column.append(part)
                path.append((node.depth + average_path_length(node.n_samples)) / trees)
                continue
            f = int(node.feature_idx)
            for side, bound in ((0, min(box[1][f], node.threshold)), (1, max(box[0][f], node.threshold))):
                child = tuple(part.copy() for part in box)
                child[1 - side][f] = bound
                child[2][f] *= size[2 * node.node_id + side] / node.n_samples
                boxes[2 * node.node_id + side] = child
    return {"low": np.array(low), "high": np.array(high), "share": np.array(share), "path": np.array(path)}


def path_contributions(leaves: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """How much each feature of each row of ``x`` shortens its mean path, on average over all orders of getting to know them."""
    n_features = x.shape[1]
    points, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    out = np.empty(x.shape)
    for i, row in enumerate(x):
        own = (leaves["low"] < row) & (row <= leaves["high"])
        integral = np.zeros(own.shape)
        for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
            chance = t * own + (1 - t) * leaves["share"]
            integral += weight * chance.prod(1)[:, None] / chance
        out[i] = -(leaves["path"] @ ((own - leaves["share"]) * integral))
    return out
