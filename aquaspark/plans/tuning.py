"""Search for each zone's best recipe: which inputs, which learner and how strong a penalty."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaspark.models import moments
from aquaspark.operators import features as feat
from aquaspark.plans import modelling
from aquaspark.plans.linear_fits import filled
from aquaspark.plans.learners import training_frame

CALENDAR = ("doy", "month", "mday", "wday", "season", "is_holiday", "ancyc", "restriction_level")
WEATHER = ("tmax", "sun", "pe", "aquifer", "wvrain", "kerburnrain")
RESPONSES = ("ftemp", "fprecp", "cm", "stat", "api", "storage")

#: Inputs of the four preparations.
PREPARATIONS = {
    "weather": WEATHER,
    "weather_calendar": CALENDAR + WEATHER,
    "responses": CALENDAR + WEATHER + RESPONSES,
    "everything": tuple(feat.MODEL_FEATURES),
}
#: Each preparation is tried with both learners at 31 settings: 248 trials a zone.
RIDGE_STRENGTHS = tuple(float(s) for s in np.round(np.logspace(-3, 4.5, 31), 6))
COMPONENT_SHARES = tuple(float(s) for s in np.round(1 - np.logspace(-0.3, -6, 31), 8))


def trials(folds: list[np.ndarray], columns: list[str], preparations: dict[str, tuple[str, ...]] = PREPARATIONS) -> list[tuple[str, str, float, int, float]]:
    """(preparation, learner, setting, inputs, mean squared error over the folds) of every recipe, from one matrix per fold.

    The last of ``columns`` is the target. Each fold is predicted by a fit on the total less that fold.
    """
    total, target, errors = sum(folds), len(columns), {}
    for fold in folds:
        for name, inputs in preparations.items():
            spectrum = moments.Spectrum(total - fold, [columns.index(c) + 1 for c in inputs], target)
            fits = {("ridge", s): spectrum.ridge(s) for s in RIDGE_STRENGTHS} | {("components", s): spectrum.components(s) for s in COMPONENT_SHARES}
            for (learner, setting), weights in fits.items():
                errors.setdefault((name, learner, setting, len(inputs)), []).append(moments.squared_error(fold, weights, target) / fold[0, 0])
    return [(*recipe, float(np.mean(e))) for recipe, e in errors.items()]


def tuned(rows: DataFrame) -> DataFrame:
    """Every trial per zone of ``rows(zone, fold, demand, inputs...)`` with its rank; rank 1 is the recipe to use.

    Ties go to the recipe with fewer inputs, then by name and setting. A zone with a single fold has no trials.
    """
    columns = [*feat.MODEL_FEATURES, "demand"]
    sums = moments.cross_products(moments.standardized(rows, feat.MODEL_FEATURES), ["zone", "fold"], columns)

    def search(parts: pd.DataFrame) -> pd.DataFrame:
        folds = [moments.matrix(p) for p in parts.sort_values("fold")["products"]]
        found = trials(folds, columns) if len(folds) > 1 else []
        out = pd.DataFrame(found, columns=["preparation", "learner", "setting", "n_inputs", "mse"])
        return out.assign(zone=parts["zone"].iloc[0])[["zone", *out.columns]]

    every = sums.groupBy("zone").applyInPandas(search, "zone string, preparation string, learner string, setting double, n_inputs int, mse double")
    order = Window.partitionBy("zone").orderBy("mse", "n_inputs", "preparation", "learner", "setting")
    return every.withColumn("rank", F.row_number().over(order))


def tune_models(spark: SparkSession, root: str) -> DataFrame:
    """All recipes per zone by their five-fold error on the training rows, best first."""
    train = filled(training_frame(spark, root), feat.MODEL_FEATURES).where(F.col("split") == "train")
    return tuned(modelling.fold_assignment(train, ["zone"]))
