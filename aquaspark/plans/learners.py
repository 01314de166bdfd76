"""Per-zone learners on the observed zone panel, all fitted by one grouped fit.

A fit names its learners, inputs and held-out fold. Each zone and fit is a group of its own (a zone's
daily history is bounded), so that fits spread over the cluster and a lost task repeats one group only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.models import boosting, forest, mlp
from aquaspark.operators import features as feat
from aquaspark.operators.reports import regression_metrics
from aquaspark.plans import features, modelling
from aquaspark.session import checkpoint


@dataclass(frozen=True)
class Fit:
    """Learners trained on the same rows and inputs; with a ``fold``, that fold is held out."""
    learners: tuple[str, ...]
    inputs: tuple[str, ...] = tuple(feat.MODEL_FEATURES)
    fold: int | None = None


def fit_least_squares(x: np.ndarray, y: np.ndarray):
    """Intercept and slopes of the least norm, from centred data."""
    centre = x.mean(0)
    return centre, y.mean(), np.linalg.lstsq(x - centre, y - y.mean(), rcond=None)[0]


def predict_least_squares(model, x: np.ndarray) -> np.ndarray:
    centre, mean, slopes = model
    return mean + (x - centre) @ slopes


def learner_table(trees: int = 100) -> dict[str, tuple[Callable, Callable]]:
    """The seven learners as (fit, predict) pairs; ``trees`` is the size of both forests."""
    boosted = {name: (partial(boosting.fit, preset=preset), boosting.predict) for name, preset in boosting.PRESETS.items()}
    return boosted | {
        "random_forest": (partial(forest.fit, trees=trees, bootstrap=True), forest.predict),
        "extra_trees": (partial(forest.fit, trees=trees), forest.predict),
        "mlp": (mlp.train, mlp.predict),
        "linear": (fit_least_squares, predict_least_squares),
    }


LEARNERS = tuple(learner_table())


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Zone days of the training period with demand, the model inputs, the lags and the stratified split.

    The table is checkpointed to the shared folder, so that fits that are repeated after a lost
    executor read it and don't rerun the feature pipeline.
    """
    panel = features.zone_feature_table(spark, root).where(
        F.col("date").between(F.lit(modelling.HISTORY_START), F.lit(modelling.TRAINING_END)) & F.col("demand").isNotNull())
    split = modelling.split_stratified(spark, root).select("zone", "date", "split")
    lags = features.target_lag_features(spark, root)
    rows = panel.drop(*feat.TARGET_LAG_COLUMNS).join(split, ["zone", "date"]).join(lags, ["zone", "date"], "left")
    inputs = [F.col(c).cast("double").alias(c) for c in [*feat.MODEL_FEATURES, *feat.TARGET_LAG_COLUMNS]]
    return checkpoint(rows.select("zone", "date", "split", F.col("demand").cast("double").alias("demand"), *inputs))


def filled_inputs(rows: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Inputs of ``rows`` in date order; a gap takes its split's previous value, at the start the next one, else 0."""
    by_split = rows["split"]
    values = rows[cols].astype(float)
    return values.groupby(by_split).ffill().fillna(values.groupby(by_split).bfill()).fillna(0.0).to_numpy()


def split_groups(frame: DataFrame, fits) -> DataFrame:
    """``frame`` once per fit, in about as many partitions as there are groups, so that long fits don't share a task."""
    each = frame.withColumn("fit", F.explode(F.array(*[F.lit(name) for name in fits])))
    groups = frame.select("zone").distinct().count() * len(fits)
    return each.repartition(max(1, groups), "zone", "fit")


def fit_predict(frame: DataFrame, fits: dict[str, Fit], learners: dict[str, tuple[Callable, Callable]]) -> DataFrame:
    """Predictions per zone, fit, learner and date.

    A fit with a fold returns the rows that it wasn't trained on, any other all rows. Where ``frame``
    has a column ``selected`` (a list of inputs per zone), it stands in for the fit's inputs. A zone
    without training rows gets null predictions.
    """
    schema = "zone string, fit string, learner string, date date, split string, demand double, prediction double"

    def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        plan = fits[rows["fit"].iloc[0]]
        x = filled_inputs(rows, list(rows["selected"].iloc[0]) if "selected" in rows else list(plan.inputs))
        y, train = rows["demand"].to_numpy(float), (rows["split"] == "train").to_numpy()
        kept = np.ones(len(rows), bool)
        if plan.fold is not None:
            train = train & (rows["fold"] != plan.fold).to_numpy()
            kept = ~train
        out = rows.loc[kept, ["zone", "fit", "date", "split", "demand"]]
        parts = []
        for name in plan.learners:
            fit, predict = learners[name]
            parts.append(out.assign(learner=name, prediction=predict(fit(x[train], y[train]), x[kept]) if train.any() else np.nan))
        return pd.concat(parts)[["zone", "fit", "learner", "date", "split", "demand", "prediction"]]

    return split_groups(frame, fits).groupBy("zone", "fit").applyInPandas(fit_group, schema)


def split_metrics(spark: SparkSession, root: str, names: tuple[str, ...]) -> DataFrame:
    """RMSE, MAE and R^2 per zone, learner and split."""
    scored = fit_predict(training_frame(spark, root), {name: Fit((name,)) for name in names}, learner_table())
    return regression_metrics(scored, ["zone", "learner", "split"], "demand", "prediction").withColumnRenamed("n", "n_rows")


def mlp_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, a neural regressor (100 hidden units, at most 500 epochs, early stopping on a 10%
    held-out share of the training rows) on the training split."""
    return split_metrics(spark, root, ("mlp",))


def random_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, 100 fully grown trees on rows drawn with replacement from the training split."""
    return split_metrics(spark, root, ("random_forest",))


def extra_trees_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, 100 extremely randomised trees (random thresholds, no bootstrap, fully grown) on the training split."""
    return split_metrics(spark, root, ("extra_trees",))


def boosted_trees_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, 100 rounds of boosted trees by three presets: depth 3, depth 6 with an L2 penalty, and symmetric of depth 6."""
    return split_metrics(spark, root, tuple(boosting.PRESETS))
