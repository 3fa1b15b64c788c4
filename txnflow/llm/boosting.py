"""Gradient-boosted trees for yes-or-no labels, kept as flat arrays for fast scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth: node ``k`` leads to ``2k + 1`` and ``2k + 2``."""

    features: np.ndarray  # (trees, 2**depth - 1)
    limits: np.ndarray
    leaves: np.ndarray  # (trees, 2**depth)
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        if not len(rows):
            return np.zeros(0)
        trees, at = np.arange(len(self.features)), np.zeros((len(rows), len(self.features)), np.int64)
        own = np.arange(len(rows))[:, None]
        for _ in range(self.leaves.shape[1].bit_length() - 1):
            at = 2 * at + 1 + (rows[own, self.features[trees, at]] > self.limits[trees, at])
        total = self.base + self.leaves[trees, at - self.features.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, n_trees: int = 80, depth: int = 4,
        rate: float = 0.15, bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Boost trees on the logistic loss.

    ``directions`` has +1 for features whose growth may only raise the score, -1 for those
    that may only lower it, and 0 for free ones.  A split that breaks this is not taken, and
    the values on either side of one are kept apart in all nodes below it.
    """
    n_features, inner = rows.shape[1], 2**depth - 1
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    out = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                np.zeros((n_trees, inner + 1)), base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            inside = np.flatnonzero(node == k)
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f in range(n_features if len(inside) > 1 else 0):
                g, h = (np.cumsum(np.bincount(binned[f, inside], v[inside], bins)) for v in (slope, curve))
                left, right = g / (h + smoothing), (g[-1] - g) / (h[-1] - h + smoothing)
                left, right = np.clip(left, low[k], high[k]), np.clip(right, low[k], high[k])
                whole = np.clip(g[-1] / (h[-1] + smoothing), low[k], high[k])
                value = lambda w, g, h: 2 * g * w - (h + smoothing) * w * w
                gain = value(left, g, h) + value(right, g[-1] - g, h[-1] - h) - value(whole, g[-1], h[-1])
                gain = np.where(directions[f] * (right - left) < 0, 0, gain)[: len(cuts[f])]
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], f, at, left[at], right[at])
            gain, f, at, left, right = best
            a, b = 2 * k + 1, 2 * k + 2
            low[[a, b]], high[[a, b]] = low[k], high[k]
            if left == right == 0.0:
                node[inside] = a  # no split: everything goes left
                continue
            out.features[tree, k], out.limits[tree, k] = f, cuts[f][at]
            node[inside] = np.where(binned[f, inside] > at, b, a)
            if directions[f]:
                middle = (left + right) / 2
                if directions[f] > 0:
                    high[a], low[b] = middle, middle
                else:
                    low[a], high[b] = middle, middle
        for leaf in range(inner + 1):
            inside = node == inner + leaf
            weight = slope[inside].sum() / (curve[inside].sum() + smoothing)
            weight = rate * np.clip(weight, low[inner + leaf], high[inner + leaf])
            out.leaves[tree, leaf] = weight
            score[inside] += weight
    return out
