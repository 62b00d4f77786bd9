"""Boosted lookup tables: an additive model over binned features and pairs of them.

Shallow trees are boosted one feature at a time in turn, so each feature gets
one table from bins to scores, and then for the pairs of features that explain
most of what is left. A row's score is the sum of its table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8


class AdditiveModel:
    """Tables fitted to 0/1 labels; ``scores`` gives the probability of a 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 6):
        count = features.shape[1]
        self.edges = [self._edges(column) for column in features.T]
        # Smoothed, so that one-sided or missing labels still give a score.
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.tables, self.pairs = np.zeros((count, BINS)), []
        if not len(labels) or labels.min() == labels.max():
            return
        bins = self._bins(features)
        margin = np.full(len(labels), self.base)
        for _ in range(rounds):
            for k in range(count):
                step = rate * self._tree(*self._sums(bins[:, k], labels, margin, BINS))
                self.tables[k] += step
                margin += step[bins[:, k]]
        coarse = self._coarse(bins)
        cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(count), 2)}

        def explained(cell: np.ndarray) -> float:
            slope, weight = self._sums(cell, labels, margin, PAIR_BINS**2)
            return float((slope**2 / (weight + 1)).sum())

        chosen = sorted(cells, key=lambda pair: -explained(cells[pair]))[:pairs]
        self.pairs = [(a, b, np.zeros(PAIR_BINS**2)) for a, b in chosen]
        for _ in range(rounds // 2):
            for a, b, table in self.pairs:
                step = rate * self._quadrants(*self._sums(cells[a, b], labels, margin, PAIR_BINS**2))
                table += step
                margin += step[cells[a, b]]

    @staticmethod
    def _edges(column: np.ndarray) -> np.ndarray:
        """The lower ends of all bins but the first: one for each value if they are few."""
        values = np.unique(column)
        return values[1:] if len(values) <= BINS else np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]))

    def coarse_bins(self, feature: int) -> tuple[int, int]:
        """A feature's bins times the first number, divided by the second, are its bins in pairs."""
        count = len(self.edges[feature]) + 1
        return min(PAIR_BINS, count), count

    def _coarse(self, bins: np.ndarray) -> np.ndarray:
        by = np.array([self.coarse_bins(k) for k in range(bins.shape[1])], int).reshape(-1, 2)
        return bins * by[:, 0] // by[:, 1]

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)], axis=1)

    @staticmethod
    def _sums(cell: np.ndarray, labels: np.ndarray, margin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return np.bincount(cell, labels - chance, size), np.bincount(cell, chance * (1 - chance), size)

    @classmethod
    def _tree(cls, slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
        """A tree over ordered bins: split where it explains most, down to ``depth``."""
        whole = slope.sum() / (weight.sum() + 1)
        if depth == 0 or len(slope) < 2:
            return np.full(len(slope), whole)
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (left_weight + 1) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + 1)
        at = int(gain.argmax()) + 1
        return np.concatenate((cls._tree(slope[:at], weight[:at], depth - 1), cls._tree(slope[at:], weight[at:], depth - 1)))

    @staticmethod
    def _quadrants(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A tree over a square of bins: one cut of each feature, where the four parts explain most."""
        sums = [np.pad(x.reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight)]
        best, out = -1.0, None
        for i in range(1, PAIR_BINS):
            for j in range(1, PAIR_BINS):
                (s, w) = (np.array([[x[i, j], x[i, -1] - x[i, j]], [x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j]]]) for x in sums)
                gain = (s**2 / (w + 1)).sum()
                if gain > best:
                    best, out = gain, np.repeat(np.repeat(s / (w + 1), [i, PAIR_BINS - i], 0), [j, PAIR_BINS - j], 1)
        return out.ravel()

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        margin = self.base + self.tables[np.arange(features.shape[1]), bins].sum(axis=1)
        coarse = self._coarse(bins)
        for a, b, table in self.pairs:
            margin += table[coarse[:, a] * PAIR_BINS + coarse[:, b]]
        return 1 / (1 + np.exp(-margin))
