"""Isolation forest: trees grown on small random subsamples, every row scored by path length.

Training draws, in one pass, each tree's subsample of about ``sample_size`` rows (a row joins
tree t when a seeded uniform draw falls below sample_size / n), then grows the trees in
parallel, one small group per tree. The forest is a few arrays per tree (bounded by the
subsample size, not the data), so it is broadcast to score all rows in a vectorised UDF.
Scores follow the usual convention: ``score = 0.5 - 2 ** (-E[h] / c(psi))``, negative for
anomalies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TREE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + np.euler_gamma) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size) of one isolation tree; leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, 0)]
    while stack:
        idx, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx)])
        if parent >= 0:
            nodes[parent][3 + side] = me
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        spread = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spread > 0)
        if len(usable) == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(sub[:, f].min(), sub[:, f].max()))
        nodes[me][1], nodes[me][2] = f, t
        stack.append((idx[sub[:, f] >= t], depth + 1, me, 1))
        stack.append((idx[sub[:, f] < t], depth + 1, me, 0))
    return [tuple(n) for n in nodes]


def fit(df: DataFrame, features: Sequence[str], key: str, trees: int = 100, sample_size: int = 256, seed: int = 42) -> pd.DataFrame:
    """The forest as a small table of nodes (one row per node of every tree).

    ``key`` identifies a row; the subsample draws hash it with the seed and the tree number, so
    the same rows are drawn on every run and after any task retry.
    """
    feats = list(features)
    n = df.count()
    psi = min(sample_size, n)
    share = psi / n
    rows = df.select(*feats, F.col(key).alias("_row"))
    uniform = lambda t: F.abs(F.xxhash64(F.lit(seed), t, F.col("_row"))) % 1000003 / 1000003.0
    draws = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: uniform(t) < share)
    members = rows.select(*feats, F.explode(draws).alias("tree"))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + tree)
        nodes = grow_tree(pdf[feats].to_numpy(dtype=float), rng, max_depth)
        return pd.DataFrame([(tree, *nd) for nd in nodes], columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    return members.groupBy("tree").applyInPandas(build, TREE_SCHEMA).toPandas()


def score_column(forest: pd.DataFrame, features: Sequence[str], sample_size: int):
    """A vectorised UDF of the feature columns returning the anomaly score (negative = anomalous)."""
    grouped = [g.sort_values("node") for _, g in forest.groupby("tree")]
    arrays = [(g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(), g["right"].to_numpy(),
               g["size"].to_numpy()) for g in grouped]
    psi = int(forest.loc[forest["node"] == 0, "size"].max())
    norm = average_path(psi)

    @pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        total = np.zeros(len(x))
        for feat, thr, left, right, size in arrays:
            node = np.zeros(len(x), dtype=int)
            depth = np.zeros(len(x))
            active = feat[node] >= 0
            while active.any():
                f = feat[node[active]]
                go_right = x[active, f] >= thr[node[active]]
                node[active] = np.where(go_right, right[node[active]], left[node[active]])
                depth[active] += 1
                active = feat[node] >= 0
            total += depth + np.array([average_path(s) for s in size[node]])
        mean_path = total / len(arrays)
        return pd.Series(0.5 - 2.0 ** (-mean_path / norm))
    return score(*[F.col(c) for c in features])
