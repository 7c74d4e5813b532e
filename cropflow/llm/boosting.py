"""Small gradient-boosted trees for bounded tables of features (logistic loss)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

CUTS_AT_ONCE = 32  # bounds the numbers made from the table of all cuts


@dataclass
class BoostedTrees:
    """Complete trees of equal depth; a row's score is the sigmoid of their summed leaf values."""

    depth: int = 3
    rounds: int = 60
    rate: float = 0.2
    bias: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to labels 0 and 1. Splits are chosen among up to 32 quantiles of each feature."""
        columns, bounds = [], []
        for j in range(x.shape[1]):
            values = np.unique(x[:, j])
            cuts = (values[1:] + values[:-1]) / 2
            if len(cuts) > 32:
                cuts = np.unique(np.quantile(x[:, j], np.linspace(0, 1, 34)[1:-1]))
            columns += [j] * len(cuts)
            bounds += cuts.tolist()
        mean = float(np.clip(y.mean() if len(y) else 0, 1e-3, 1 - 1e-3))
        self.bias, self.trees = float(np.log(mean / (1 - mean))), []
        if not columns:
            return self
        feature, bound = np.array(columns), np.array(bounds)
        blocks = [slice(i, i + CUTS_AT_ONCE) for i in range(0, len(feature), CUTS_AT_ONCE)]
        above = [x[:, feature[b]] > bound[b] for b in blocks]  # a byte for each row and cut
        margin = np.full(len(y), self.bias)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            leaf = np.zeros(len(y), int)
            splits = np.zeros((1 << self.depth) - 1, int)
            for level in range(self.depth):
                for node in range(1 << level):
                    rows = leaf == node
                    g, h = gradient[rows], weight[rows]
                    sums = [(g @ part, h @ part) for part in (block[rows].astype(np.float64) for block in above)]
                    right_g, right_h = (np.concatenate(s) for s in zip(*sums))
                    left_g, left_h = g.sum() - right_g, h.sum() - right_h
                    gain = right_g**2 / (right_h + 1) + left_g**2 / (left_h + 1)
                    splits[(1 << level) - 1 + node] = int(np.argmax(gain))
                chosen = splits[(1 << level) - 1 + leaf]
                leaf = 2 * leaf + (x[np.arange(len(y)), feature[chosen]] > bound[chosen])
            top = np.bincount(leaf, gradient, 1 << self.depth)
            values = self.rate * top / (np.bincount(leaf, weight, 1 << self.depth) + 1)
            self.trees.append((feature[splits], bound[splits], values))
            margin += values[leaf]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 for the rows of ``x``."""
        margin, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, bound, values in self.trees:
            leaf = np.zeros(len(x), int)
            for level in range(self.depth):
                at = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (x[rows, feature[at]] > bound[at])
            margin += values[leaf]
        return 1 / (1 + np.exp(-margin))
