"""Model preprocessing fitted on training rows only: imputation, scaling, quantile transform, PCA.

Fitted statistics are one-row aggregates used as scalar subqueries, so applying them to every
row needs no join and no driver round trip; only the PCA loadings (a small matrix) are solved on
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def impute_with_indicator(df: DataFrame, train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``<c>_filled`` (training mean where missing) and ``<c>_missing`` flags."""
    means = {c: train.select(F.avg(c)).scalar() for c in cols}
    out = {}
    for c in cols:
        out[f"{c}_filled"] = F.coalesce(F.col(c), means[c])
        out[f"{c}_missing"] = F.col(c).isNull()
    return df.withColumns(out)


def standardize(df: DataFrame, train: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sd`` with the training mean and population sd; sd 0 gives NULL."""
    stats = train.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols])
    out = {}
    for c in cols:
        s = stats.select(F.col(c)).scalar()
        out[f"{c}{suffix}"] = F.when(s["s"] > 0, (F.col(c) - s["m"]) / s["s"])
    return df.withColumns(out)


def interpolate(x: Column, knots: Column, levels: Sequence[float]) -> Column:
    """Piecewise-linear map of ``x`` through ``knots`` (ascending) onto ``levels``, clamped at the ends."""
    lv = F.array(*[F.lit(float(v)) for v in levels])
    n = len(levels)
    idx = F.aggregate(knots, F.lit(0), lambda acc, k: acc + F.when(k <= x, 1).otherwise(0))
    lo_i, hi_i = F.greatest(idx, F.lit(1)), F.least(idx + 1, F.lit(n))
    k_lo, k_hi = F.element_at(knots, lo_i), F.element_at(knots, hi_i)
    l_lo, l_hi = F.element_at(lv, lo_i), F.element_at(lv, hi_i)
    frac = F.when(k_hi > k_lo, (x - k_lo) / (k_hi - k_lo)).otherwise(F.lit(0.0))
    inside = l_lo + frac * (l_hi - l_lo)
    return F.when(x.isNull(), None).when(idx == 0, F.lit(float(levels[0]))).when(idx >= n, F.lit(float(levels[-1]))).otherwise(inside)


def quantile_transform(df: DataFrame, train: DataFrame, cols: Sequence[str], n_quantiles: int = 101,
                       accuracy: int = 10000) -> DataFrame:
    """Map each column to [0, 1] through its training quantiles (the fitted knots are the model)."""
    levels = [i / (n_quantiles - 1) for i in range(n_quantiles)]
    row = train.agg(*[F.percentile_approx(c, levels, accuracy).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        knots = F.array(*[F.lit(float(v)) for v in row[c]])
        out[c] = interpolate(F.col(c), knots, levels)
    return df.withColumns(out)


def extreme_columns(train: DataFrame, cols: Sequence[str], k: float = 5.0) -> list[str]:
    """Columns with a training value beyond median +- k robust sd (sd of values clipped to p5..p95).

    Two aggregate passes; the fitted bounds are a few numbers per column.
    """
    q = train.agg(*[F.percentile(c, [0.05, 0.5, 0.95]).alias(c) for c in cols]).first()
    clipped = {c: F.least(F.greatest(F.col(c), F.lit(q[c][0])), F.lit(q[c][2])) for c in cols if q[c] is not None}
    rstd = train.agg(*[F.stddev_pop(e).alias(c) for c, e in clipped.items()]).first()
    flags = train.agg(*[F.max((F.abs(F.col(c) - F.lit(q[c][1])) > k * rstd[c]).cast("int")).alias(c) for c in clipped]).first()
    return [c for c in clipped if flags[c] == 1]


def pca_loadings(train: DataFrame, cols: Sequence[str], k: int) -> np.ndarray:
    """Leading ``k`` eigenvectors of the training covariance matrix (columns), largest loading positive."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = train.agg(*[F.covar_samp(a, b).alias(f"{a}__{b}") for a, b in pairs]).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        cov[i, j] = cov[j, i] = row[f"{a}__{b}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    return comps


def project(df: DataFrame, cols: Sequence[str], comps: np.ndarray, prefix: str = "pc") -> DataFrame:
    out = {}
    for j in range(comps.shape[1]):
        expr = None
        for i, c in enumerate(cols):
            term = F.col(c) * F.lit(float(comps[i, j]))
            expr = term if expr is None else expr + term
        out[f"{prefix}{j + 1}"] = expr
    return df.withColumns(out)
