"""Gradient-boosted decision trees for yes-or-no labels, kept in flat numpy arrays.

Every tree is complete to a fixed depth, so its nodes lie in one array and a whole
batch of rows descends by indexing, without a branch per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold``: (trees, 2**depth - 1); ``value``: (trees, 2**depth)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.bias), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), int)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def _best_split(bins, gradient, hessian, edges, direction, low, high, least_weight):
    """(gain, feature, bin, left value, right value) of the best split of some rows. A
    feature of direction 1 may only raise the value from left to right, one of -1 only
    lower it; values stay between ``low`` and ``high``."""
    best = (1e-6, 0, -1, 0.0, 0.0)
    all_g, all_h = gradient.sum(), hessian.sum()
    whole = all_g**2 / (all_h + 1)
    for f, cuts in enumerate(edges):
        size = len(cuts) + 1
        g = np.cumsum(np.bincount(bins[:, f], gradient, size))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hessian, size))[:-1]
        left = np.clip(g / (h + 1), low, high)
        right = np.clip((all_g - g) / (all_h - h + 1), low, high)
        gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - whole
        allowed = (h >= least_weight) & (all_h - h >= least_weight) & (direction[f] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        if len(gain) and gain.max() > best[0]:
            at = int(gain.argmax())
            best = (gain[at], f, at, left[at], right[at])
    return best


def fit(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, least_weight: float = 2.0) -> BoostedTrees:
    """Fit to 0/1 ``labels``. ``direction`` holds for each feature 1 (a higher value never
    lowers the score), -1 (never raises it) or 0 (free)."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0) for column in rows.T]
    binned = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, rows.T)], 1) if len(rows) else rows.astype(int)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, inner = float(np.log(share / (1 - share))), 2**depth - 1
    score = np.full(len(rows), bias)
    feature, threshold, value = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        gradient, hessian = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        node, limits, values = np.zeros(len(rows), int), {0: (-4.0, 4.0)}, {0: 0.0}
        for n in range(inner):
            here, (low, high) = node == n, limits[n]
            gain, f, at, left, right = _best_split(binned[here], gradient[here], hessian[here], edges, direction, low, high, least_weight)
            limits[2 * n + 1] = limits[2 * n + 2] = (low, high)
            values[2 * n + 1] = values[2 * n + 2] = values[n]
            if at >= 0:
                feature[t, n], threshold[t, n] = f, edges[f][at]
                values[2 * n + 1], values[2 * n + 2] = left, right
                middle = (left + right) / 2
                if direction[f]:  # what lies below keeps to its side of the middle
                    sides = [(low, middle), (middle, high)][:: direction[f]]
                    limits[2 * n + 1], limits[2 * n + 2] = sides
            node[here] = 2 * n + 1 + (binned[here, f] > at if at >= 0 else 0)
        value[t] = rate * np.array([values[inner + i] for i in range(inner + 1)])
        score += value[t][node - inner]
    return BoostedTrees(feature, threshold, value, bias)
