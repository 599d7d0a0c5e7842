"""Gradient-boosted decision trees for yes-or-no questions, fitted on small tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 60
DEPTH = 4
RATE = 0.2
BINS = 24
LEAST_WEIGHT = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: feature and limit of every inner node, value of every leaf."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray
    start: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Chance of a yes for every row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, yes: np.ndarray) -> Forest:
    """Fit trees one after another to what the trees before them leave unexplained."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)], 1)
    start = float(np.log((yes.sum() + 1) / (len(yes) - yes.sum() + 1)))
    total, inner = np.full(len(x), start), 2**DEPTH - 1
    features, limits, values = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = yes - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            for own in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = np.flatnonzero(node == own)
                feature, cut = _split(binned[rows], slope[rows], weight[rows])
                if feature is not None:
                    features[tree, own], limits[tree, own] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[tree, node]] > limits[tree, node])
        leaf = node - inner
        sums = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        values[tree] = RATE * sums
        total += values[tree, leaf]
    return Forest(features, limits, values, start)


def _split(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int | None, int]:
    """The feature and cut that explain most, or none if no cut leaves enough on both sides."""
    if not len(binned):
        return None, 0
    cells = (binned + np.arange(binned.shape[1]) * BINS).ravel()
    each = binned.shape[1]
    slopes, weights = (
        np.bincount(cells, np.repeat(v, each), each * BINS).reshape(each, BINS).cumsum(1) for v in (slope, weight)
    )
    all_slope, all_weight = slopes[:, -1:], weights[:, -1:]
    gain = slopes**2 / (weights + 1) + (all_slope - slopes) ** 2 / (all_weight - weights + 1)
    gain[(weights < LEAST_WEIGHT) | (all_weight - weights < LEAST_WEIGHT)] = -np.inf
    best = int(gain.argmax())
    if gain.flat[best] <= float(all_slope[0, 0] ** 2 / (all_weight[0, 0] + 1)) + 1e-9:
        return None, 0
    return best // BINS, best % BINS
