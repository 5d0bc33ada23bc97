"""Gradient-boosted trees for two classes, in numpy, on features cut into few levels."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of one depth whose sums are log-odds."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.25, levels: int = 16, penalty: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.levels, self.penalty = trees, depth, rate, levels, penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.levels + 1)[1:-1])) for column in x.T]
        level = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], 1)
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        odds = np.full(len(x), self.start)
        inner = 2**self.depth - 1
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.cut = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-odds))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(x), np.int64)
            for depth in range(self.depth):
                width, first = 2**depth, 2**depth - 1
                gains, at = np.full(width, 1e-6), np.full((width, 2), -1)
                for f in range(x.shape[1]):
                    if not len(cuts[f]):
                        continue
                    cell, size = (node - first) * self.levels + level[:, f], width * self.levels
                    g = np.bincount(cell, slope, size).reshape(width, -1).cumsum(1)
                    h = np.bincount(cell, bend, size).reshape(width, -1).cumsum(1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    value = lambda a, b: a**2 / (b + self.penalty)
                    gain = (value(g, h) + value(all_g - g, all_h - h) - value(all_g, all_h))[:, : len(cuts[f])]
                    best = gain.argmax(1)
                    better = gain[np.arange(width), best] > gains
                    gains[better] = gain[np.arange(width), best][better]
                    at[better] = np.stack((np.full(width, f), best), 1)[better]
                for k, (f, b) in enumerate(at):
                    if f >= 0:
                        self.feature[tree, first + k], self.cut[tree, first + k] = f, cuts[f][b]
                node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[tree, node]] > self.cut[tree, node])
            leaf = node - inner
            self.leaf[tree] = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + self.penalty)
            odds += self.leaf[tree, leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            odds += leaf[node - len(feature)]
        return odds
