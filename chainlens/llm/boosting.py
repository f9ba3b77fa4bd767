"""Small gradient-boosted trees and isotonic calibration, fitted on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 48


@dataclass
class Trees:
    """Trees of equal depth: node i has the children 2i+1 and 2i+2; the last level holds the values."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    @classmethod
    def fit(cls, rows: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 1.0) -> Trees:
        """Boost the logistic loss with second-order steps on binned features."""
        y = y.astype(float)
        n, width = rows.shape
        cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(width)]
        binned = np.stack([np.searchsorted(cuts[j], rows[:, j], side="left") for j in range(width)], 1)
        mean = min(max(y.mean(), 1e-3), 1 - 1e-3)
        start = float(np.log(mean / (1 - mean)))
        margin, inner = np.full(n, start), 2**depth - 1
        feature, cut, value = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
        for t in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, curve, node = y - p, p * (1 - p), np.zeros(n, int)
            for i in range(inner):
                own = node == i
                g, h = slope[own], curve[own]
                best, at = 1e-6, None
                for j in range(width):
                    if len(cuts[j]):
                        left_g = np.cumsum(np.bincount(binned[own, j], g, len(cuts[j]) + 1))[:-1]
                        left_h = np.cumsum(np.bincount(binned[own, j], h, len(cuts[j]) + 1))[:-1]
                        gain = left_g**2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge) - g.sum() ** 2 / (h.sum() + ridge)
                        if gain.max() > best:
                            best, at = gain.max(), (j, int(gain.argmax()))
                if at:
                    feature[t, i], cut[t, i] = at[0], cuts[at[0]][at[1]]
                node[own] = 2 * i + 1 + (rows[own, feature[t, i]] > cut[t, i])
            leaf = node - inner
            value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
            margin += value[t][leaf]
        return cls(feature, cut, value, start)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds for each row."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), int)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += value[node - inner] if len(rows) else 0
        return total


@dataclass
class Calibration:
    """A rising step function from margins to chances, joined by straight lines."""

    x: np.ndarray
    chance: np.ndarray

    @classmethod
    def fit(cls, margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Calibration:
        """Pool neighbours that break the order until the chances rise with the margin."""
        blocks: list[list[float]] = []
        for i in np.argsort(margin, kind="stable"):
            blocks.append([margin[i] * weight[i], y[i] * weight[i], weight[i]])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        x, chance = (np.array([b[k] / b[2] for b in blocks]) for k in (0, 1))
        return cls(x, np.clip(chance, 1e-4, 1 - 1e-4))

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.x, self.chance)
