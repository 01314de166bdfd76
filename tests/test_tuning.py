"""Recipes chosen from subtracted moments against plain refits, and the linear learners on small rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aquaspark.operators import features as feat
from aquaspark.plans import tuning
from aquaspark.plans.linear_fits import fitted, predicted, removal_shares


def refit(x, y, learner: str, setting: float):
    """Prediction function of one recipe, fitted the long way."""
    mean, spread = x.mean(0), x.std(0)
    z = (x - mean) / spread
    if learner == "ridge":
        slopes = np.linalg.solve(z.T @ z + setting * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    else:
        _, size, turn = np.linalg.svd(z, full_matrices=False)
        kept = np.append(0, np.cumsum(size**2))[:-1] < setting * (size**2).sum()
        slopes = turn[kept].T @ ((turn[kept] @ (z.T @ (y - y.mean()))) / size[kept] ** 2)
    return lambda new: y.mean() + (new - mean) / spread @ slopes


def test_chosen_recipe_equals_a_plain_search(spark):
    rng, columns = np.random.default_rng(8), list(feat.MODEL_FEATURES)
    x = rng.normal(size=(150, len(columns))) * rng.uniform(0.1, 50, len(columns)) + 10
    y = 200 + x[:, columns.index("tmax")] - 0.2 * x[:, columns.index("storage")] + 20 * rng.normal(size=150)
    fold = np.arange(150) % 5 + 1
    rows = [("a", int(f), *map(float, v), float(t)) for f, v, t in zip(fold, x, y)] + [("lone", 1, *map(float, x[0]), 1.0)]
    found = tuning.tuned(spark.createDataFrame(rows, ["zone", "fold", *columns, "demand"])).orderBy("rank").collect()
    assert len(found) == 248 and {r.zone for r in found} == {"a"}
    errors = {}
    for r in found:
        places = [columns.index(c) for c in tuning.PREPARATIONS[r.preparation]]
        parts = [((refit(x[fold != k][:, places], y[fold != k], r.learner, r.setting)(x[fold == k][:, places]) - y[fold == k]) ** 2).mean() for k in range(1, 6)]
        errors[r.preparation, r.learner, r.setting] = np.mean(parts)
        assert np.isclose(r.mse, errors[r.preparation, r.learner, r.setting], rtol=1e-6)
    assert min(errors, key=errors.get) == (found[0].preparation, found[0].learner, found[0].setting)


def test_held_out_parts_are_predicted_by_models_that_did_not_see_them(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 2))
    y = 4 + x @ [2.0, -1.0] + rng.normal(size=90)
    part = np.arange(90) % 3  # 0 is never learned from
    rows = spark.createDataFrame([("a", i, int(part[i]), float(y[i]), *map(float, x[i])) for i in range(90)] + [("untrained", 99, 0, 1.0, 0.0, 0.0)],
                                 "zone string, row int, part int, demand double, u double, v double")
    models = fitted(rows, ["u", "v"], {"all": ["u", "v"]}, ["least_squares"], crossed=True)
    found = {r.row: r.p for r in predicted(rows, ["u", "v"], models).select("row", F.col("fits")[0]["prediction"].alias("p")).collect()}
    ones = np.column_stack([np.ones(90), x])
    by_part = {k: ones @ np.linalg.lstsq(ones[part == 3 - k], y[part == 3 - k], rcond=None)[0] for k in (1, 2)}
    by_part[0] = (by_part[1] + by_part[2]) / 2
    assert all(np.isclose(found[i], by_part[part[i]][i]) for i in range(90)) and found[99] is None


def test_the_input_that_is_missed_most_comes_first(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3))
    rows = [("a", 1, float(3 * a + b), float(a), float(b), float(c)) for a, b, c in x]
    frame = spark.createDataFrame(rows, "zone string, part int, demand double, u double, v double, w double").withColumn("selected", F.array(F.lit("u"), F.lit("v"), F.lit("w")))
    shares = {r.input: r.importance for r in removal_shares(frame, ["u", "v", "w"]).collect()}
    assert shares["u"] > 0.8 > shares["v"] > 0.05 and shares["w"] < 1e-6 and np.isclose(sum(shares.values()), 1)
