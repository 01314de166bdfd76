"""Seven linear learners per zone, all fitted from one pass over the rows and applied inside Spark."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.models import moments
from aquaspark.session import written

#: Least squares, four ridge penalties, and least squares on the directions that hold 90 % and 99 % of the inputs' variance.
LEARNERS = {
    "least_squares": lambda s: s.ridge(),
    "ridge_1": lambda s: s.ridge(1.0),
    "ridge_10": lambda s: s.ridge(10.0),
    "ridge_100": lambda s: s.ridge(100.0),
    "ridge_1000": lambda s: s.ridge(1000.0),
    "components_90": lambda s: s.components(0.9),
    "components_99": lambda s: s.components(0.99),
}
TARGET = "demand"


def filled(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """A gap in an input takes its zone and split's previous value, at the start the next one, else 0."""
    series = Window.partitionBy("zone", "split").orderBy("date")
    past, whole = (series.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    return written(rows.withColumns({c: F.coalesce(F.last(c, True).over(past), F.first(c, True).over(whole), F.lit(0.0)) for c in inputs}), "filled-rows")


def fitted(rows: DataFrame, columns: Sequence[str], fits: dict[str, Sequence[str]], learners: Sequence[str] = tuple(LEARNERS),
           crossed: bool = False) -> DataFrame:
    """(zone, part, fit, learner, weights) for ``rows(zone, part, demand, columns...)``; a fit names its inputs among ``columns``.

    Part 0 is never learned from; its models see all other parts. With ``crossed``, each other part gets
    models that didn't see it, and part 0 their mean. A column ``selected`` (inputs per zone) stands in
    for the fits' inputs. Zones without other parts get no model.
    """
    names = [*columns, TARGET]
    keys = ["zone", "part", *(["selected"] if "selected" in rows.columns else [])]
    if "selected" in keys:  # a list can't be a key in tasks
        rows = rows.withColumn("selected", F.array_join("selected", ","))

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        made = {part: moments.matrix(p) for part, p in zip(parts["part"], parts["products"]) if part > 0}
        wanted = {fit: parts["selected"].iloc[0].split(",") for fit in fits} if "selected" in parts else fits
        out = []
        for fit, inputs in wanted.items() if made else ():
            places = [names.index(c) + 1 for c in inputs]
            total, found = sum(made.values()), {}
            for part in made if crossed else [0]:
                spectrum = moments.Spectrum(total - made[part] if part else total, places, len(names))
                found[part] = {name: LEARNERS[name](spectrum) for name in learners}
            if crossed:
                found[0] = {name: np.mean([f[name] for f in found.values()], axis=0) for name in learners}
            out += [(parts["zone"].iloc[0], part, fit, name, weights[:-1]) for part, some in found.items() for name, weights in some.items()]
        return pd.DataFrame(out, columns=["zone", "part", "fit", "learner", "weights"])

    sums = moments.cross_products(rows, keys, names)
    return sums.groupBy("zone").applyInPandas(solve, "zone string, part int, fit string, learner string, weights array<double>")


def predicted(rows: DataFrame, columns: Sequence[str], models: DataFrame) -> DataFrame:
    """``rows`` with ``fits``: (fit, learner, prediction) of every model of their zone and part. The models are small: one row per zone and part."""
    packed = models.groupBy("zone", "part").agg(F.collect_list(F.struct("fit", "learner", "weights")).alias("models"))
    value = F.transform("models", lambda m: F.struct(m["fit"].alias("fit"), m["learner"].alias("learner"), moments.linear_value(m["weights"], columns).alias("prediction")))
    return rows.join(packed, ["zone", "part"], "left").withColumn("fits", value).drop("models")


def removal_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(zone, input, importance): by how much the error grows when least squares must do without an input; a zone's shares sum to 1.

    ``rows`` are as in ``fitted``, with ``selected``.
    """
    names = [*columns, TARGET]

    def shares(parts: pd.DataFrame) -> pd.DataFrame:
        inputs, total = parts["selected"].iloc[0].split(","), sum(moments.matrix(p) for p in parts["products"])

        def error(some):
            return moments.squared_error(total, moments.Spectrum(total, [names.index(c) + 1 for c in some], len(names)).ridge(), len(names))
        least = error(inputs)
        grown = np.array([max(0.0, error([c for c in inputs if c != out]) - least) for out in inputs])
        return pd.DataFrame({"zone": parts["zone"].iloc[0], "input": inputs, "importance": grown / max(grown.sum(), 1e-300)})

    train = rows.where("part > 0").withColumn("selected", F.array_join("selected", ","))
    return moments.cross_products(train, ["zone", "selected"], names).groupBy("zone").applyInPandas(shares, "zone string, input string, importance double")
