"""Gradient-boosted trees for a few numeric features, small enough to travel with a task."""

from __future__ import annotations

import numpy as np

#: Trees, their depth, and the share of each tree's answer that counts.
TREES, DEPTH, RATE = 40, 3, 0.3

#: Second-order weight that a leaf needs, and the shrinkage of its value.
LEAST_WEIGHT, SHRINKAGE = 1.0, 1.0


def grown(features: np.ndarray, slopes: np.ndarray, bends: np.ndarray, depth: int) -> tuple | float:
    """A tree for the logistic loss: (feature, threshold, tree up to it, tree above it), or a leaf's value."""
    total, weight = slopes.sum(), bends.sum()
    best = (1e-6, 0, 0.0)
    for k in range(features.shape[1] if depth else 0):
        order = np.argsort(features[:, k], kind="stable")
        values, left, below = features[order, k], np.cumsum(slopes[order]), np.cumsum(bends[order])
        cut = np.flatnonzero((values[1:] > values[:-1]) & (below[:-1] >= LEAST_WEIGHT) & (weight - below[:-1] >= LEAST_WEIGHT))
        if len(cut):
            gain = left[cut] ** 2 / (below[cut] + SHRINKAGE) + (total - left[cut]) ** 2 / (weight - below[cut] + SHRINKAGE) - total**2 / (weight + SHRINKAGE)
            at = int(np.argmax(gain))
            best = max(best, (float(gain[at]), k, float(values[cut[at]] + values[cut[at] + 1]) / 2))
    if best[0] <= 1e-6:
        return float(-RATE * total / (weight + SHRINKAGE))
    _, k, threshold = best
    low = features[:, k] <= threshold
    return k, threshold, grown(features[low], slopes[low], bends[low], depth - 1), grown(features[~low], slopes[~low], bends[~low], depth - 1)


def answers(tree: tuple | float, features: np.ndarray) -> np.ndarray:
    """A tree's value for each row."""
    if isinstance(tree, float):
        return np.full(len(features), tree)
    k, threshold, low, high = tree
    return np.where(features[:, k] <= threshold, answers(low, features), answers(high, features))


def fit(features: np.ndarray, labels: np.ndarray) -> tuple:
    """Trees whose summed answers are the log-odds of label 1."""
    margin, trees = np.zeros(len(labels)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        trees.append(grown(features, chance - labels, chance * (1 - chance), DEPTH))
        margin += answers(trees[-1], features)
    return tuple(trees)


def chances(trees: tuple, features: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row."""
    return 1 / (1 + np.exp(-sum((answers(tree, features) for tree in trees), np.zeros(len(features)))))
