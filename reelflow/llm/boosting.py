"""Gradient-boosted trees for a bounded set of labelled rows, as plain arrays that tasks can score with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node i has children 2i + 1 and 2i + 2, and leaves follow the inner nodes."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(x), self.start)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3,
              bins: int = 32, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the logistic loss; cuts lie between quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, x.T)], axis=1)
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    total, inner = np.full(len(y), start), 2 ** depth - 1
    all_features, all_cuts, all_leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        features, cuts, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for parent in range(inner):
            rows = np.flatnonzero(node == parent)
            best = 1e-9
            for feature, edge in enumerate(edges):
                if not len(edge) or len(rows) < 2:
                    continue
                s = np.cumsum(np.bincount(binned[rows, feature], slope[rows], len(edge) + 1))
                h = np.cumsum(np.bincount(binned[rows, feature], bend[rows], len(edge) + 1))
                gain = (s ** 2 / (h + penalty) + (s[-1] - s) ** 2 / (h[-1] - h + penalty))[:-1] - s[-1] ** 2 / (h[-1] + penalty)
                if gain.max() > best:
                    best, features[parent], cuts[parent] = gain.max(), feature, edge[gain.argmax()]
            node[rows] = 2 * parent + 1 + (x[rows, features[parent]] > cuts[parent])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += leaves[leaf]
        all_features.append(features)
        all_cuts.append(cuts)
        all_leaves.append(leaves)
    return BoostedTrees(np.array(all_features), np.array(all_cuts), np.array(all_leaves), start)
