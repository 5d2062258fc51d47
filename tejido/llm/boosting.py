"""Gradient-boosted trees on binned features, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete trees as flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 2.0) -> Forest:
    """Boost trees of ``depth`` levels on the logistic loss. With one class only, or no
    rows, the forest always answers with that class's smoothed share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Forest(feature[:0], threshold[:0], leaf[:0], base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain = np.zeros((len(cuts), width, bins))
            for f, column in enumerate(binned):
                place = (node - first) * bins + column
                g = np.bincount(place, slope, width * bins).reshape(width, bins)
                h = np.bincount(place, curve, width * bins).reshape(width, bins)
                gl, hl = np.cumsum(g, 1), np.cumsum(h, 1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                worth = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - gl[:, -1:] ** 2 / (hl[:, -1:] + ridge)
                worth[:, len(cuts[f]) :] = 0
                gain[f] = np.where((hl > 1) & (hr > 1), worth, 0)
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(1)
            for w, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[f, w, b] > 1e-6:
                    feature[t, first + w], threshold[t, first + w] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        place = node - inner
        leaf[t] = -rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + ridge)
        total += leaf[t, place]
    return Forest(feature, threshold, leaf, base)
