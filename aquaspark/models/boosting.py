"""Gradient-boosted regression trees for grouped fits (one bounded training set per group).

Inputs are cut into quantile bins once. A tree grows level by level: one histogram of all nodes,
features and bins gives each node's best cut, or in symmetric trees the one cut that serves all
nodes of the level best. ``l2`` shrinks leaf values and enters the gain of every cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Preset:
    depth: int
    l2: float = 0.0
    symmetric: bool = False
    rounds: int = 100
    step: float = 0.1


PRESETS = {"boosted_depth3": Preset(3), "boosted_depth6_l2": Preset(6, l2=1.0), "boosted_symmetric": Preset(6, l2=3.0, symmetric=True)}


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])


def leaves(tree, bins: np.ndarray) -> np.ndarray:
    """Leaf number of each row; ``tree`` holds (feature, last bin on the left) per node of each level."""
    node = np.zeros(len(bins), np.int64)
    for feature, cut in tree:
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])
    return node


def grow(bins: np.ndarray, residual: np.ndarray, preset: Preset):
    """Levels of one tree and its leaf values; a node without a useful cut passes all rows to the left."""
    n, p = bins.shape
    tree, node, weights = [], np.zeros(n, np.int64), np.repeat(residual, p)
    within = bins + np.arange(p) * BINS
    for level in range(preset.depth):
        shape = (1 << level, p, BINS)
        place = (within + node[:, None] * (p * BINS)).ravel()
        total = np.bincount(place, weights, np.prod(shape)).reshape(shape).cumsum(2)
        count = np.bincount(place, minlength=np.prod(shape)).reshape(shape).cumsum(2)

        def score(s, c):
            return s**2 / np.maximum(c + preset.l2, 1e-12)
        rest, others = total[:, :, -1:] - total, count[:, :, -1:] - count
        gain = score(total, count) + score(rest, others) - score(total[:, :, -1:], count[:, :, -1:])
        gain = np.where((count > 0) & (others > 0), gain, 0.0).reshape(1 << level, -1)
        if preset.symmetric:
            gain = np.broadcast_to(gain.sum(0), gain.shape)
        best = gain.argmax(1)
        useful = gain[np.arange(len(best)), best] > 1e-12
        tree.append((best // BINS, np.where(useful, best % BINS, BINS)))
        node = 2 * node + (bins[np.arange(n), tree[-1][0][node]] > tree[-1][1][node])
    size = 1 << preset.depth
    values = np.bincount(node, residual, size) / np.maximum(np.bincount(node, minlength=size) + preset.l2, 1e-12)
    return tree, preset.step * values, node


def fit(x: np.ndarray, y: np.ndarray, preset: Preset):
    cuts = [np.unique(np.quantile(v, np.arange(1, BINS) / BINS)) for v in x.T]
    bins, start, trees = binned(x, cuts), y.mean(), []
    residual = y - start
    for _ in range(preset.rounds):
        tree, values, node = grow(bins, residual, preset)
        residual = residual - values[node]
        trees.append((tree, values))
    return cuts, start, trees


def predict(model, x: np.ndarray) -> np.ndarray:
    cuts, start, trees = model
    bins = binned(x, cuts)
    return start + sum(values[leaves(tree, bins)] for tree, values in trees)
