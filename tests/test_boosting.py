"""Boosted trees: held-out accuracy of each preset, the penalty's effect, and the grouped job."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from aquaspark.models import boosting
from aquaspark.plans import learners


@pytest.mark.parametrize("name", boosting.PRESETS)
def test_held_out_accuracy(name):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=(2000, 4)), np.ones(2000)])  # one constant input
    y = 2 * x[:, 0] + np.sin(3 * x[:, 1]) + 0.05 * rng.normal(size=2000)
    prediction = boosting.predict(boosting.fit(x[:1600], y[:1600], boosting.PRESETS[name]), x[1600:])
    assert 1 - ((y[1600:] - prediction) ** 2).sum() / ((y[1600:] - y[1600:].mean()) ** 2).sum() > 0.9


def test_penalty_shrinks_leaves():
    x, y = np.array([[0.0], [0.0], [1.0], [1.0]]), np.array([0.0, 0.0, 4.0, 4.0])
    def once(l2):
        return boosting.predict(boosting.fit(x, y, boosting.Preset(1, l2=l2, rounds=1, step=1.0)), x)
    assert np.allclose(once(0.0), y)
    assert np.allclose(once(2.0), [1, 1, 3, 3])  # residuals -2 and 2, halved by a penalty as large as the leaf


def test_gaps_are_filled_within_the_split():
    rows = pd.DataFrame({"split": ["train", "test", "train", "test"], "a": [1.0, None, None, 4.0], "b": [None] * 4})
    assert learners.filled_inputs(rows, ["a", "b"]).tolist() == [[1, 0], [4, 0], [1, 0], [4, 0]]


def test_each_zone_preset_and_split_is_reported(spark, tables):
    out = learners.boosted_trees_fit(spark, tables).toPandas()
    assert set(out["learner"]) == set(boosting.PRESETS) and set(out["split"]) == {"train", "test"}
    assert not out.duplicated(["zone", "learner", "split"]).any()
    assert (out[out["split"] == "train"]["r2"] > 0).all()
