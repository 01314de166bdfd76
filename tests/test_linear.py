"""Least squares per key against NumPy, also for keys with fewer rows than coefficients."""

from __future__ import annotations

import numpy as np

from aquaspark.models import linear


def test_short_and_collinear_keys_take_the_least_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(5, 2, (60, 3))
    x[40:, 2] = 2 * x[40:, 0]  # the last key's terms depend on each other
    y = 4 + x @ [1.0, -2.0, 0.5] + rng.normal(0, 0.1, 60)
    keys = ["one"] + ["three"] * 3 + ["full"] * 36 + ["collinear"] * 20
    rows = [(k, *map(float, v), float(t)) for k, v, t in zip(keys, x, y)]
    model = linear.fit_ols(spark.createDataFrame(rows, "k string, a double, b double, c double, y double"), ["k"], ["a", "b", "c"], "y")
    found = {r.k: [r.intercept, *r.coef] for r in model.collect()}
    for key in set(keys):
        at = [i for i, k in enumerate(keys) if k == key]
        expected = np.linalg.lstsq(np.column_stack([np.ones(len(at)), x[at]]), y[at], rcond=None)[0]
        assert np.allclose(found[key], expected, atol=1e-6), key
