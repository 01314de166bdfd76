"""Forests, votes, selected inputs and the blend, on small rows with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from aquaspark.models import forest
from aquaspark.plans import experiments
from aquaspark.plans.learners import Fit, fit_least_squares, fit_predict, predict_least_squares


@pytest.mark.parametrize("bootstrap", [True, False])
def test_forest_is_accurate_on_new_rows_and_ranks_the_strong_input_first(bootstrap):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=(1500, 4)), np.ones(1500)])  # one constant input
    y = 3 * x[:, 2] + np.sin(3 * x[:, 1]) + 0.05 * rng.normal(size=1500)
    model = forest.fit(x[:1200], y[:1200], trees=30, bootstrap=bootstrap)
    assert 1 - ((y[1200:] - forest.predict(model, x[1200:])) ** 2).mean() / y[1200:].var() > 0.9
    shares = forest.importances(model)
    assert shares.argmax() == 2 and shares[4] == 0 and np.isclose(shares.sum(), 1)


def test_trees_grow_until_targets_are_equal():
    x, y = np.array([[1.0], [1.0], [2.0], [3.0]]), np.array([0.0, 2.0, 5.0, 9.0])
    assert np.allclose(forest.predict(forest.fit(x, y, trees=3), x), [1, 1, 5, 9])  # equal inputs share a leaf
    constant = forest.fit(x, np.full(4, 7.0), trees=2, bootstrap=True)
    assert np.allclose(forest.predict(constant, x), 7) and forest.importances(constant).sum() == 0


def test_best_cut_lies_between_the_groups():
    x = np.array([[0.0, 5.0], [1.0, 1.0], [10.0, 4.0], [11.0, 2.0]])
    tree = forest.grow(x, np.array([-1.0, -1.0, 1.0, 1.0]), 1, True, type("Once", (), {"multinomial": lambda *a, **k: np.ones((1, 4), int)})())
    assert tree.feature[0] == 0 and tree.threshold[0] == 5.5 and len(tree.feature) == 3


def test_least_squares_of_collinear_inputs():
    x = np.array([[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]])
    model = fit_least_squares(x, np.array([3.0, 5.0, 7.0]))
    assert np.allclose(model[2], [1, 1]) and np.allclose(predict_least_squares(model, np.array([[4.0, 4.0]])), 9)


def votes(spark, errors):
    rows = [("a", step, group, 1, learner, rmse, mae, 0.0) for step, group, learner, rmse, mae in errors]
    return experiments.with_votes(spark.createDataFrame(
        rows, "zone string, step int, input_group string, n_inputs int, learner string, rmse double, mae double, r2 double"))


def test_votes_need_both_errors_to_fall_and_more_than_half(spark):
    steps = experiments.step_votes(votes(spark, [
        (1, "season", "p", 5.0, 4.0), (1, "season", "q", 5.0, 4.0),
        (2, "holiday", "p", 4.0, 4.0), (2, "holiday", "q", 4.0, 3.0),  # p ties in one error: one vote of two
        (3, "rain", "p", 3.0, 3.0), (3, "rain", "q", 3.9, 2.0),
        (4, "target_lags", "p", 1.0, 1.0), (4, "target_lags", "q", 1.0, 1.0)]))
    assert [(r.step, r.n_votes, r.consensus) for r in steps.orderBy("step").collect()] == [
        (1, 2, True), (2, 1, False), (3, 2, True), (4, 2, True)]
    zones = spark.createDataFrame([("a",), ("b",), ("a",)], "zone string")
    chosen = {r.zone: r.selected for r in experiments.selected_inputs(steps, zones).collect()}
    assert chosen == {"a": ["season", "aquifer", "wvrain", "kerburnrain"], "b": list(experiments.ALL_INPUTS)}


def test_each_step_is_refitted_on_its_inputs(spark, monkeypatch):
    monkeypatch.setattr(experiments, "INPUT_GROUPS", {"season": ["season"], "rain": ["aquifer", "tmax"]})
    rng, start = np.random.default_rng(4), dt.date(2020, 1, 1)
    x = rng.normal(size=(200, 3))
    y = 5 + x @ [1.0, 2.0, 0.5] + rng.normal(size=200)
    test = np.arange(200) % 3 == 0
    columns = {c: 0.0 for c in experiments.EVERY_COLUMN}
    rows = [{"zone": "a", "date": start + dt.timedelta(i), "split": "test" if test[i] else "train", "demand": float(y[i]),
             **columns, "season": float(x[i, 0]), "aquifer": float(x[i, 1]), "tmax": float(x[i, 2])} for i in range(200)]
    found = {r.step: r for r in experiments.ablation_metrics(spark.createDataFrame(rows)).where("learner = 'least_squares'").collect()}
    for step, width in ((1, 1), (2, 3)):
        a = np.column_stack([np.ones(200), x[:, :width]])
        error = y[test] - a[test] @ np.linalg.lstsq(a[~test], y[~test], rcond=None)[0]
        assert found[step].n_inputs == width
        assert np.isclose(found[step].rmse, np.sqrt((error**2).mean())) and np.isclose(found[step].mae, np.abs(error).mean())


def test_summary_takes_the_best_learner_and_its_gain(spark):
    scores = spark.createDataFrame([("a", "p", 2.0, 1.0, 0.5), ("a", "q", 3.0, 1.0, 0.4)], "zone string, learner string, rmse double, mae double, r2 double")
    ablation = votes(spark, [(1, "season", "p", 8.0, 4.0), (2, "rain", "p", 9.0, 4.0), (3, "storage", "p", 6.0, 4.0)])
    assert [tuple(r) for r in experiments.summarise(scores, ablation).collect()] == [("a", "p", 2.0, 0.5, 25.0)]


def test_no_day_is_predicted_by_a_model_that_saw_it(spark):
    start = dt.date(2020, 1, 1)
    rows = [("a", start + dt.timedelta(i), "test" if i % 4 == 0 else "train", None if i % 4 == 0 else i % 5 + 1, float(i), float(i)) for i in range(40)]
    frame = spark.createDataFrame(rows, "zone string, date date, split string, fold int, demand double, doy double")
    seen = {"seen": (lambda x, y: x[:, 0], lambda model, x: np.isin(x[:, 0], model).astype(float))}
    out = fit_predict(frame, {str(k): Fit(("seen",), ("doy",), k) for k in range(1, 6)}, seen).toPandas()
    assert (out["prediction"] == 0).all()
    assert (out[out["split"] == "train"].groupby("date").size() == 1).all() and (out[out["split"] == "test"].groupby("date").size() == 5).all()


def test_blend_adds_a_model_only_if_the_error_falls(spark):
    rows = [("two", "train", 0.0, 1.0, -1.0, 9.0), ("two", "train", 0.0, 1.0, -1.0, -9.0), ("two", "test", 0.0, 9.0, 9.0, 0.0),
            ("one", "train", 0.0, 0.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "zone string, split string, demand double, least_squares double, ridge_100 double, components_99 double")
    weights = {r[0]: tuple(r)[1:] for r in experiments.blend_weights(frame).collect()}
    assert weights == {"two": (0.5, 0.5, 0.0), "one": (1.0, 0.0, 0.0)}
