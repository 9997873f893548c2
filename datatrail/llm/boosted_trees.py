"""Gradient-boosted decision trees for two classes over binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class BoostedTrees:
    """Complete trees: node i has the children 2i + 1 and 2i + 2, rows with
    value > threshold go to the second."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.start)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.3,
                      l2: float = 1.0) -> BoostedTrees:
    """Fit ``x`` (rows, features), bins below ``BINS``, to the 0/1 labels ``y`` by Newton
    boosting on the log loss."""
    rows, features = x.shape
    inner, cells = 2**depth - 1, features * BINS
    place = (x + np.arange(features) * BINS).astype(np.int64)
    start = float(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS, np.int64),
                         np.zeros((trees, inner + 1)))
    score = np.full(rows, start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(rows, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * cells + place).ravel()
            g, h = (np.bincount(cell, np.repeat(v, features), width * cells).reshape(width, features, BINS).cumsum(2)
                    for v in (slope, curve))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + l2) + (all_g - g)**2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
            best = gain[..., :-1].reshape(width, -1).argmax(1)
            model.feature[tree, first:first + width], model.threshold[tree, first:first + width] = np.divmod(best, BINS - 1)
            at = 2 * at + 1 + (x[np.arange(rows), model.feature[tree, at]] > model.threshold[tree, at])
        at -= inner
        model.leaf[tree] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + l2)
        score += model.leaf[tree, at]
    return model
