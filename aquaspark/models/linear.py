"""Least squares per key from aggregated second moments; scoring is a JVM-side dot product."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import pandas_udf


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def solve_centred(n: float, cov_upper, cxy, means, y_mean: float, ridge: float = 0.0, rcond: float = 1e-10) -> np.ndarray:
    """Coefficients from centred moments, optionally ridge-regularised.

    Where the rows leave directions open, plain least squares takes the solution of the least norm, its intercept included.
    """
    p = len(means)
    S = np.zeros((p, p))
    for (i, j), v in zip(_pairs(p), cov_upper):
        S[i, j] = S[j, i] = 0.0 if v is None else v
    c = np.array([0.0 if v is None else v for v in cxy])
    if ridge > 0:
        S = S + (ridge / n) * np.eye(p)
    values, vectors = np.linalg.eigh(S)
    known = values > rcond * values.max()
    beta = vectors[:, known] @ ((vectors[:, known].T @ c) / values[known])
    if ridge == 0 and not known.all():
        free = vectors[:, ~known]
        along = free.T @ means
        beta = beta + free @ along * (y_mean - means @ beta) / (1 + along @ along)
    return beta


def _solver(ridge: float, least_rows: int):
    @pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(n: pd.Series, cov: pd.Series, cxy: pd.Series, means: pd.Series, y_mean: pd.Series) -> pd.Series:
        out = []
        for nv, cv, xv, mv, yv in zip(n, cov, cxy, means, y_mean):
            out.append(None if nv < least_rows else solve_centred(nv, cv, xv, np.asarray(mv, float), yv, ridge).tolist())
        return pd.Series(out)
    return solve


def fit_ols(df: DataFrame, keys: Sequence[str], features: Sequence[str], y: str, ridge: float = 0.0,
            least_rows: int = 1) -> DataFrame:
    """Per key: ``n_rows``, ``intercept`` and ``coef`` (array in feature order) on complete rows.

    Two aggregations: per-key means, then the mean of the centred cross products packed as one
    vector per row and reduced by ``Summarizer`` (a JVM-side, mergeable aggregate, so partial sums
    are combined map-side). Centring by the exact means keeps the moments accurate. The p x p
    solve per key runs in a vectorised UDF on the aggregated rows. Coefficients are NULL when a
    key has fewer than ``least_rows`` rows.
    """
    feats = list(features)
    p = len(feats)
    complete = df.where(F.col(y).isNotNull())
    for f in feats:
        complete = complete.where(F.col(f).isNotNull())
    complete = complete.select(*keys, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(feats)],
                               F.col(y).cast("double").alias("_y"))
    means = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(p)],
                                        F.avg("_y").alias("_my"))
    d = [F.col(f"_x{i}") - F.col(f"_m{i}") for i in range(p)]
    dy = F.col("_y") - F.col("_my")
    products = [d[i] * d[j] for i, j in _pairs(p)] + [di * dy for di in d]
    centred = complete.join(means, list(keys)).select(*keys, array_to_vector(F.array(*products)).alias("_v"))
    moments = centred.groupBy(*keys).agg(vector_to_array(Summarizer.mean(F.col("_v"))).alias("_mom"))
    npair = len(_pairs(p))
    agg = means.join(moments, list(keys)).select(
        *keys, "n_rows", F.array(*[F.col(f"_m{i}") for i in range(p)]).alias("_mx"), "_my",
        F.slice("_mom", 1, npair).alias("_cov"), F.slice("_mom", npair + 1, p).alias("_cxy"))
    solved = agg.withColumn("coef", _solver(ridge, least_rows)("n_rows", "_cov", "_cxy", "_mx", "_my"))
    dot = F.aggregate(F.zip_with("coef", "_mx", lambda b, m: b * m), F.lit(0.0), lambda a, v: a + v)
    return solved.select(*keys, "n_rows", F.when(F.col("coef").isNotNull(), F.col("_my") - dot).alias("intercept"), "coef")


def linear_prediction(features: Sequence[str], coef: str = "coef", intercept: str = "intercept") -> Column:
    terms = [F.get(F.col(coef), F.lit(i)) * F.col(f) for i, f in enumerate(features)]
    expr = F.col(intercept)
    for t in terms:
        expr = expr + t
    return expr


def coefficient_rows(model: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Long (keys, term, coefficient, n_rows) with the intercept first."""
    entries = [F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))]
    entries += [F.struct(F.lit(f).alias("term"), F.element_at("coef", i + 1).alias("coefficient")) for i, f in enumerate(features)]
    return model.select(*keys, "n_rows", F.explode(F.array(*entries)).alias("e")).select(*keys, "e.term", "e.coefficient", "n_rows")
