"""Linear learners solved from sums of products, so that a pass over the rows serves every fit.

``cross_products`` gives one matrix per key. Matrices add and subtract: the training part of a fold is the
total minus the fold, and a set of inputs is a part of the matrix. So folds, inputs and penalties
need no further pass, and neither do squared errors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Matrices that a task gathers before it passes them on.
HELD_KEYS = 500


def standardized(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` less their mean and over their spread, which keeps sums of products exact."""
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c) for c in columns]).first()
    return rows.withColumns({c: (F.col(c) - F.lit(stats[c]["mean"] or 0.0)) / F.lit(stats[c]["spread"] or 1.0) for c in columns})


def cross_products(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key ``products``: the matrix of sums of products of a one and the ``columns``, row by row.

    Every task adds up its own rows first, so only matrices are shuffled. ``columns`` hold no null.
    """
    keys, columns = list(keys), list(columns)
    schema = rows.select(*keys).schema.add("products", T.ArrayType(T.DoubleType()))

    def packed(sums: dict) -> pd.DataFrame:
        return pd.DataFrame([(*key, made.ravel()) for key, made in sums.items()], columns=[*keys, "products"])

    def add(batches):
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), batch[columns].to_numpy(float)])
            for key, places in batch.groupby(keys).indices.items():
                some = values[places]
                key = key if isinstance(key, tuple) else (key,)
                sums[key] = sums.get(key, 0) + some.T @ some
            if len(sums) > HELD_KEYS:
                yield packed(sums)
                sums = {}
        if sums:
            yield packed(sums)

    parts = rows.select(*keys, *columns).mapInPandas(add, schema)
    return parts.groupBy(*keys).agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products"))


def matrix(products) -> np.ndarray:
    """The square matrix of a ``products`` column's value."""
    values = np.asarray(products, float)
    return values.reshape(2 * (int(len(values) ** 0.5),))


class Spectrum:
    """Inputs of one training part, turned to uncorrelated directions; each learner weighs these in its own way."""

    def __init__(self, products: np.ndarray, inputs: Sequence[int], target: int):
        """``inputs`` and ``target`` are places in the matrix, where 0 is the one."""
        self.size, self.inputs, self.n = len(products), np.asarray(inputs, int), products[0, 0]
        means = products[0] / self.n
        own = products[np.ix_(self.inputs, self.inputs)] / self.n - np.outer(means[self.inputs], means[self.inputs])
        self.spread = np.sqrt(np.maximum(np.diag(own), 0))
        self.spread[self.spread < 1e-9] = np.inf  # constant inputs get no weight
        self.means, self.target_mean = means[self.inputs], means[target]
        self.shared = (products[self.inputs, target] / self.n - self.means * self.target_mean) / self.spread
        values, self.directions = np.linalg.eigh(own / np.outer(self.spread, self.spread))
        self.values = np.maximum(values, 0)
        self.known = self.values > 1e-9 * max(self.values.max(initial=0), 1e-300)

    @property
    def determined(self) -> bool:
        """Whether the rows fix every input's weight."""
        return bool(self.known.all() and np.isfinite(self.spread).all())

    def _weights(self, per_direction: np.ndarray) -> np.ndarray:
        slopes = self.directions @ (per_direction * (self.directions.T @ self.shared)) / self.spread
        out = np.zeros(self.size)
        out[self.inputs], out[0] = slopes, self.target_mean - self.means @ slopes
        return out

    def ridge(self, strength: float = 0.0) -> np.ndarray:
        """Weights over the matrix's columns, the first for the one; without ``strength`` plain least squares of the least norm."""
        return self._weights(np.where(self.known, 1 / np.where(self.known, self.values + strength / self.n, 1), 0))

    def components(self, share: float) -> np.ndarray:
        """Least squares on the leading directions that hold ``share`` of the inputs' variance."""
        kept = self.known & (np.cumsum(self.values) > (1 - share) * self.values.sum())  # directions ascend by variance
        return self._weights(np.where(kept, 1 / np.where(kept, self.values, 1), 0))


def squared_error(products: np.ndarray, weights: np.ndarray, target: int) -> float:
    """Sum of squared errors of ``weights`` on the rows of ``products``."""
    error = weights.copy()
    error[target] -= 1
    return max(0.0, float(error @ products @ error))


def linear_value(weights, columns: Sequence[str]):
    """Prediction column of an array of weights, the first for the one."""
    return F.aggregate(F.zip_with(weights, F.array(F.lit(1.0), *[F.col(c) for c in columns]), lambda w, x: w * x), F.lit(0.0), lambda a, v: a + v)
