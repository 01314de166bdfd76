"""Forests of fully grown regression trees for grouped fits (one bounded training set per group).

All trees of a block grow together, one level at a time, so that a level is a few array operations
instead of one call per node. A random forest draws rows with replacement and takes each node's best
cut; extremely randomised trees use every row and one random threshold per node and input. Nodes
split until their targets are equal or no input varies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 5_000  # rows of all trees that grow together: bounds a level's arrays, not the result


@dataclass
class Forest:
    """Nodes of all trees; ``root`` holds each tree's first node, and a node's right child follows its left one."""
    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    importance: np.ndarray


def reduction(left_sum, left_weight, total, weight):
    """Fall in squared error by a cut, from sums and weights of the left side and of the node."""
    right = np.maximum(weight - left_weight, 1e-300)
    return left_sum**2 / np.maximum(left_weight, 1e-300) + (total - left_sum) ** 2 / right - total**2 / weight


def random_cuts(x, row, wy, w, node, starts, total, weight, rng):
    """Per node, the best of one uniform threshold per input; fall -inf where no input varies."""
    order = np.argsort(node, kind="stable")
    values = x[row[order]]
    low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    cut = low + rng.random(low.shape) * (high - low)
    cut = np.where(cut < high, cut, low)
    left = values <= cut[node[order]]
    left_sum = np.add.reduceat(left * wy[order, None], starts)
    left_weight = np.add.reduceat(left * w[order, None], starts)
    fall = np.where(high > low, reduction(left_sum, left_weight, total[:, None], weight[:, None]), -np.inf)
    best, each = fall.argmax(1), np.arange(len(starts))
    return fall[each, best], best, cut[each, best]


def best_cuts(x, row, wy, w, order, starts, total, weight):
    """Per node, the cut that lowers the squared error most; ``order`` sorts the rows by node, then by each input."""
    sizes = np.diff(np.append(starts, len(row)))
    segment = np.repeat(np.arange(len(starts)), sizes)
    values = x.T[np.arange(x.shape[1])[:, None], row[order]]

    def running(v):
        sums = np.cumsum(v[order], axis=1)
        before = np.concatenate([np.zeros((len(order), 1)), sums], axis=1)[:, starts]
        return sums - before[:, segment]
    fall = reduction(running(wy), running(w), total[segment], weight[segment])
    fall[:, :-1][values[:, 1:] <= values[:, :-1]] = -np.inf
    fall[:, starts + sizes - 1] = -np.inf
    highest = np.maximum.reduceat(fall, starts, axis=1)
    best, each = highest.argmax(0), np.arange(len(starts))
    chosen = fall[best[segment], np.arange(len(row))]
    hits = np.flatnonzero(chosen == highest[best, each][segment])
    place = hits[np.unique(segment[hits], return_index=True)[1]]
    below, above = values[best, place], values[best, np.minimum(place + 1, len(row) - 1)]
    middle = (below + above) / 2
    return highest[best, each], best, np.where(middle < above, middle, below)


def grow(x, y, trees, bootstrap, rng) -> Forest:
    """``trees`` trees grown together; importances are each tree's shares of the error's fall, summed over trees."""
    n, p = x.shape
    if bootstrap:
        drawn = rng.multinomial(n, np.full(n, 1 / n), size=trees)
        node, row = np.nonzero(drawn)
        w = drawn[node, row].astype(float)
    else:
        node, row, w = np.repeat(np.arange(trees), n), np.tile(np.arange(n), trees), np.ones(n * trees)
    order = np.argsort(x[row], axis=0, kind="stable").T if bootstrap else None
    tree, first, levels, falls = np.arange(trees), 0, [], np.zeros((trees, p))
    while len(node):
        k, wy = len(tree), w * y[row]
        total, weight = np.bincount(node, wy, k), np.bincount(node, w, k)
        starts = np.cumsum(np.bincount(node, minlength=k)) - np.bincount(node, minlength=k)
        if bootstrap:
            by_node = np.argsort(node.astype(np.min_scalar_type(k))[order], axis=1, kind="stable")
            order = np.take_along_axis(order, by_node, axis=1)
            fall, feature, cut = best_cuts(x, row, wy, w, order, starts, total, weight)
        else:
            fall, feature, cut = random_cuts(x, row, wy, w, node, starts, total, weight, rng)
        by_row = np.argsort(node, kind="stable")
        varied = np.maximum.reduceat(y[row[by_row]], starts) > np.minimum.reduceat(y[row[by_row]], starts)
        split = varied & np.isfinite(fall)
        children = first + k + 2 * (np.cumsum(split) - 1)
        levels.append((np.where(split, feature, -1), cut, np.where(split, children, -1), total / weight))
        np.add.at(falls, (tree[split], feature[split]), np.maximum(fall[split], 0))
        stays = split[node]
        side = x[row, feature[node]] > cut[node]
        child = 2 * (np.cumsum(split) - 1)[node] + side
        if bootstrap:
            place = np.cumsum(stays) - 1
            order = place[order[stays[order]].reshape(p, -1)]
        node, row, w = child[stays], row[stays], w[stays]
        tree, first = np.repeat(tree[split], 2), first + k
    feature, cut, left, value = (np.concatenate(parts) for parts in zip(*levels))
    shares = falls / np.where(falls.sum(1) > 0, falls.sum(1), 1)[:, None]
    return Forest(np.arange(trees), feature, cut, left, value, shares.sum(0))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 100, bootstrap: bool = False, seed: int = 42):
    """Blocks of trees and the mean that their leaf values are relative to."""
    rng, mean = np.random.default_rng(seed), y.mean()
    block = max(1, BLOCK // len(y))
    return mean, [grow(x, y - mean, min(block, trees - done), bootstrap, rng) for done in range(0, trees, block)]


def predict(model, x: np.ndarray) -> np.ndarray:
    mean, forests = model
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for forest in forests:
        for node in forest.root:
            at = np.full(len(x), node)
            inner = rows[forest.feature[at] >= 0]
            while len(inner):
                here = at[inner]
                at[inner] = forest.left[here] + (x[inner, forest.feature[here]] > forest.threshold[here])
                inner = inner[forest.feature[at[inner]] >= 0]
            total += forest.value[at]
    return mean + total / sum(len(forest.root) for forest in forests)


def importances(model) -> np.ndarray:
    """Share of each input in the error's fall, averaged over trees; they sum to 1, or are all 0 if no tree splits."""
    total = sum(forest.importance for forest in model[1])
    return total / total.sum() if total.sum() > 0 else total
