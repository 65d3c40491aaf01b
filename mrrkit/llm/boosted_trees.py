"""Gradient-boosted decision trees for small feature tables, in numpy.

Trees are fitted on a bounded sample and applied to feature matrices inside
tasks.  Features are cut into bins once; each tree splits all nodes of a level
together by the usual second-order gain of the logistic loss.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, shrink: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.shrink = trees, depth, rate, bins, shrink
        self.start, self.model = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """``x``: rows by features; ``y``: 0 or 1.  Without rows of both labels the score is constant."""
        n, width = x.shape
        share = (y.sum() + 0.5) / (n + 1)
        self.start, self.model = float(np.log(share / (1 - share))), []
        if n == 0 or y.min() == y.max():
            return self
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)[1:-1])) for f in range(width)]
        code = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
        score = np.full(n, self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            grad, hess = y - p, p * (1 - p)
            node, splits = np.zeros(n, np.int64), []
            for level in range(self.depth):
                nodes = 1 << level
                best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, np.inf)
                for f in range(width):
                    slot, size = node * self.bins + code[:, f], nodes * self.bins
                    g = np.bincount(slot, grad, size).reshape(nodes, -1).cumsum(axis=1)
                    h = np.bincount(slot, hess, size).reshape(nodes, -1).cumsum(axis=1)
                    gain = g**2 / (h + self.shrink) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.shrink) - g[:, -1:] ** 2 / (h[:, -1:] + self.shrink)
                    gain = gain[:, : len(cuts[f])]
                    if gain.shape[1]:
                        at = gain.argmax(axis=1)
                        top = gain[np.arange(nodes), at]
                        better = top > best + 1e-9
                        best, feature, cut = np.where(better, top, best), np.where(better, f, feature), np.where(better, cuts[f][at], cut)
                splits.append((feature, cut))
                node = node * 2 + (x[np.arange(n), feature[node]] > cut[node])
            leaves = np.bincount(node, grad, 1 << self.depth) / (np.bincount(node, hess, 1 << self.depth) + self.shrink) * self.rate
            score += leaves[node]
            self.model.append((splits, leaves))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        score, every = np.full(len(x), self.start), np.arange(len(x))
        for splits, leaves in self.model:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = node * 2 + (x[every, feature[node]] > cut[node])
            score += leaves[node]
        return 1 / (1 + np.exp(-score))
