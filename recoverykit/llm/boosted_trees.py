"""Gradient-boosted decision trees for a yes-or-no label, fitted on a sample that fits in memory.

All trees are complete and of equal depth, so a forest is three plain arrays
that are quick to send to tasks and to apply to many rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CHUNK_ROWS = 2_000  # few enough to stay in the processor's cache


@dataclass(frozen=True)
class BoostedTrees:
    """Per tree: the ``feature`` and ``bound`` of its inner nodes, level by level, and the ``leaf`` values."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """How likely each row's label is a yes."""
        total, inner = np.zeros(len(rows)), self.feature.shape[1]
        for begin in range(0, len(rows), _CHUNK_ROWS):
            part = np.ascontiguousarray(rows[begin:begin + _CHUNK_ROWS]).reshape(-1)
            first = np.arange(0, len(part), rows.shape[1])
            for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
                at = np.zeros(len(first), np.int64)
                for _ in range(inner.bit_length()):
                    at += at + 1 + (part[first + feature[at]] > bound[at])
                total[begin:begin + _CHUNK_ROWS] += leaf[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.3,
                      bounds: int = 24, ridge: float = 1.0) -> BoostedTrees:
    """Fits trees to the labels' gradients, each split chosen from up to ``bounds`` quantiles of a feature."""
    splits = [(f, b) for f in range(rows.shape[1])
              for b in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bounds + 2), method="lower"))[:-1]]
    if not splits:  # no feature tells rows apart
        splits = [(0, np.inf)]
    of, limit = np.array([f for f, _ in splits]), np.array([b for _, b in splits], np.float32)
    below = np.stack([rows[:, f] <= b for f, b in zip(of, limit)], axis=1).astype(np.float32)
    number, margin = np.arange(len(rows)), np.zeros(len(rows))
    shape = (trees, 2 ** depth - 1)
    feature, bound, leaf = np.zeros(shape, np.int64), np.full(shape, np.inf, np.float32), np.zeros((trees, 2 ** depth))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        node, change = np.zeros(len(rows), np.int64), (labels - chance, chance * (1 - chance))
        for level in range(depth + 1):
            width = 2 ** level
            sums = [np.bincount(node, c, width) for c in change]
            if level == depth:
                break
            weights = np.zeros((len(rows), 2 * width), np.float32)
            weights[number, node], weights[number, width + node] = change
            low = below.T @ weights
            low = low[:, :width], low[:, width:]
            high = sums[0] - low[0], np.maximum(sums[1] - low[1], 0)
            gain = low[0] ** 2 / (low[1] + ridge) + high[0] ** 2 / (high[1] + ridge)
            best = gain.argmax(axis=0)
            first = width - 1
            feature[tree, first:first + width], bound[tree, first:first + width] = of[best], limit[best]
            node = 2 * node + (below[number, best[node]] == 0)
        leaf[tree] = rate * sums[0] / (sums[1] + ridge)
        margin += leaf[tree][node]
    return BoostedTrees(feature, bound, leaf)
