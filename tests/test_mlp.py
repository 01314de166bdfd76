"""Neural regressor: held-out accuracy on a smooth function of rows built here, and the grouped job."""

from __future__ import annotations

import numpy as np

from aquaspark.models import mlp
from aquaspark.plans import learners


def test_learns_smooth_function_held_out():
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, size=(3000, 4))
    y = 3 * np.sin(x[:, 0]) + x[:, 1] ** 2 - 2 * x[:, 2] + 0.1 * rng.normal(size=3000)
    params = mlp.train(x[:2400], y[:2400])
    pred = mlp.predict(params, x[2400:])
    r2 = 1 - ((y[2400:] - pred) ** 2).sum() / ((y[2400:] - y[2400:].mean()) ** 2).sum()
    assert r2 > 0.9


def test_repeatable_for_a_seed():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(500, 3)), rng.normal(size=500)
    a, b = mlp.train(x, y, max_iter=20), mlp.train(x, y, max_iter=20)
    assert all(np.array_equal(p, q) for p, q in zip(a, b))


def test_grouped_fit_reports_both_splits(spark, tables):
    out = learners.mlp_fit(spark, tables).toPandas()
    assert set(out["split"]) == {"train", "test"}
    assert not out.duplicated(["zone", "split"]).any()
    assert (out["rmse"] >= 0).all() and out["r2"].notna().all()
