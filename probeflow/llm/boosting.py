"""Gradient-boosted trees for two classes, small enough to train in one place."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of one depth: a feature and limit per inner node, a value per leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            out += value[node - len(feature)]
        return out


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> Trees:
    """Newton boosting on the logistic loss over quantile cuts of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
    width, inner = 33, 2**depth - 1
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds, rows = np.full(len(x), start), np.arange(len(x))
    features, limits, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = weight * (y - chance), weight * chance * (1 - chance)
        feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, number = 2**level - 1, 2**level
            cell = (node - first)[:, None] * width + bins
            gain = np.zeros((x.shape[1], number, width - 1))
            for f in range(x.shape[1]):
                s, b = (np.bincount(cell[:, f], v, number * width).reshape(number, width).cumsum(1) for v in (slope, bend))
                left, right = s[:, :-1], s[:, -1:] - s[:, :-1]
                gain[f] = left**2 / (b[:, :-1] + penalty) + right**2 / (b[:, -1:] - b[:, :-1] + penalty) - s[:, -1:] ** 2 / (b[:, -1:] + penalty)
                gain[f][:, len(cuts[f]) :] = 0
            for i in range(number):
                f, cut = np.unravel_index(np.argmax(gain[:, i]), (x.shape[1], width - 1))
                if gain[f, i, cut] > 1e-6:
                    feature[first + i], limit[first + i] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        odds += value[leaf]
        features.append(feature)
        limits.append(limit)
        values.append(value)
    return Trees(start, np.array(features), np.array(limits), np.array(values))
