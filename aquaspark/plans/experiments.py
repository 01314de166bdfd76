"""Experiments on the zone models: which inputs help, which learner is best, and a stacked ensemble of all learners."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaspark.models import forest
from aquaspark.models.moments import standardized
from aquaspark.operators.reports import regression_metrics, top_n
from aquaspark.plans import diagnostics, modelling
from aquaspark.plans.learners import filled_inputs, split_groups, training_frame
from aquaspark.plans.linear_fits import LEARNERS, filled, fitted, predicted, removal_shares
from aquaspark.session import run_folder, written

# Groups of inputs in the order in which the ablation adds them.
INPUT_GROUPS = {
    "date_parts": ["doy", "month", "mday", "wday"],
    "season": ["season"],
    "holiday": ["is_holiday"],
    "temperature": ["tmax"],
    "temperature_lag1": ["tmaxlag1"],
    "temperature_lags": ["tmaxlag2", "tmaxlag3"],
    "sunshine": ["sun"],
    "sunshine_lag1": ["sunlag1"],
    "sunshine_lags": ["sunlag2", "sunlag3"],
    "evaporation": ["pe"],
    "evaporation_lags": ["pelag1", "pelag2", "pelag3"],
    "rain": ["aquifer", "wvrain", "kerburnrain"],
    "rain_lags": ["rainlag1", "rainlag2", "rainlag3"],
    "rain_sums": ["rain_l7", "rain_l6", "rain_l5", "rain_l4", "rain_l3", "rain_l2"],
    "annual_cycle": ["ancyc"],
    "rain_index": ["api"],
    "rain_index_lag1": ["lagapi"],
    "rain_index_lags": ["lag2api", "lag4api"],
    "storage": ["storage"],
    "storage_lag1": ["storagelag1"],
    "storage_lags": ["storagelag2", "storagelag4"],
    "restriction": ["restriction_level"],
    "temperature_response": ["ftemp"],
    "rain_response": ["fprecp"],
    "monthly_factor": ["cm"],
    "baseline": ["stat"],
    "baseline_lags": ["statlag1", "statlag2", "statlag3"],
    "target_lags": ["targetlag1", "targetlag2", "targetlag3"],
}
SELECTABLE = {group: cols for group, cols in INPUT_GROUPS.items() if group != "target_lags"}
ALL_INPUTS = tuple(c for cols in SELECTABLE.values() for c in cols)
EVERY_COLUMN = (*ALL_INPUTS, *INPUT_GROUPS["target_lags"])
STACKED = ("least_squares", "ridge_100", "components_99")


def prepared(frame: DataFrame) -> DataFrame:
    """Rows for the linear learners: gaps filled, inputs on one scale, and ``part`` (0 for test rows, else the fold or 1)."""
    part = F.coalesce("fold", F.lit(1)) if "fold" in frame.columns else F.lit(1)
    rows = standardized(filled(frame, EVERY_COLUMN), EVERY_COLUMN)
    return written(rows.withColumn("part", F.when(F.col("split") == "train", part).otherwise(0)), "prepared-rows")


def held_out_errors(rows: DataFrame, fits: dict[str, tuple[str, ...]]) -> DataFrame:
    """RMSE, MAE and R^2 per zone, fit and learner on the test rows."""
    models = written(fitted(rows, EVERY_COLUMN, fits), "models")
    scored = predicted(rows.where("part = 0"), EVERY_COLUMN, models).select("zone", "demand", F.explode("fits").alias("f")).select("zone", "demand", "f.*")
    return regression_metrics(scored, ["zone", "fit", "learner"], "demand", "prediction")


def ablation_metrics(frame: DataFrame) -> DataFrame:
    """Test errors of every learner per zone and step; each step adds one more group of inputs."""
    fits, inputs = {}, []
    for group, cols in INPUT_GROUPS.items():
        inputs += cols
        fits[group] = tuple(inputs)
    metrics = held_out_errors(prepared(frame), fits).withColumnRenamed("fit", "input_group")
    groups = F.array(*[F.lit(g) for g in fits])
    sizes = F.array(*[F.lit(len(inputs)) for inputs in fits.values()])
    step = F.array_position(groups, F.col("input_group")).cast("int")
    return metrics.select("zone", step.alias("step"), "input_group", F.element_at(sizes, step).alias("n_inputs"), "learner", "rmse", "mae", "r2")


def with_votes(metrics: DataFrame) -> DataFrame:
    """Adds each learner's vote and the step's consensus.

    A learner votes for a step when its RMSE and MAE are both below those of its previous step (the
    first step beats none); a tie or a missing error is no vote. Consensus needs more than half.
    """
    before = Window.partitionBy("zone", "learner").orderBy("step")
    of_step = Window.partitionBy("zone", "step")

    def falls(c: str) -> Column:
        return F.col(c) < F.coalesce(F.lag(c).over(before), F.lit(float("inf")))
    votes = metrics.withColumn("improves", F.coalesce(falls("rmse") & falls("mae"), F.lit(False)))
    return votes.withColumns({"n_votes": F.count_if("improves").over(of_step), "n_learners": F.count(F.lit(1)).over(of_step)}).withColumn(
        "consensus", 2 * F.col("n_votes") > F.col("n_learners"))


def step_votes(votes: DataFrame) -> DataFrame:
    """One row per zone and step: votes, learners and consensus."""
    return votes.groupBy("zone", "step", "input_group").agg(
        F.max("n_votes").alias("n_votes"), F.max("n_learners").alias("n_learners"), F.bool_or("consensus").alias("consensus"))


def selected_inputs(steps: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, the inputs of its consensus groups in group order, without the target's lags; all others where none was agreed."""
    groups = F.create_map(*[part for g, cols in SELECTABLE.items() for part in (F.lit(g), F.array(*[F.lit(c) for c in cols]))])
    chosen = steps.where(F.col("consensus") & F.col("input_group").isin(list(SELECTABLE))).groupBy("zone").agg(
        F.array_sort(F.collect_list(F.struct("step", groups[F.col("input_group")].alias("cols")))).alias("g"))
    return zones.select("zone").distinct().join(chosen, "zone", "left").select(
        "zone", F.coalesce(F.flatten(F.col("g.cols")), F.array(*[F.lit(c) for c in ALL_INPUTS])).alias("selected"))


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Errors, votes and consensus per zone, step and learner as groups of inputs are added one by one."""
    return with_votes(ablation_metrics(training_frame(spark, root)))


def consensus_vote(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and step, how many learners gain from the added group, and whether more than half do."""
    return step_votes(feature_ablation(spark, root))


def consensus_features(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the inputs worth keeping by the learners' votes, in their fixed order."""
    frame = training_frame(spark, root)
    return selected_inputs(step_votes(with_votes(ablation_metrics(frame))), frame)


def curves(votes: DataFrame) -> DataFrame:
    """Each error measure by zone, learner and step, with the number of agreed groups out of all."""
    agreed = votes.where("consensus").groupBy("zone").agg(F.countDistinct("step").alias("agreed_groups"))
    total = votes.groupBy("zone").agg(F.countDistinct("step").alias("all_groups"))
    long = votes.unpivot(["zone", "learner", "step", "input_group"], ["rmse", "mae", "r2"], "metric", "value")
    return long.join(total, "zone").join(agreed, "zone", "left").fillna(0, ["agreed_groups"])


def ablation_curves(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R^2 by step, learner and zone, to see where further inputs stop helping."""
    return curves(written(feature_ablation(spark, root), "ablation"))


def benchmark(frame: DataFrame, selected: DataFrame) -> DataFrame:
    """Test errors of the seven learners per zone on the zone's selected inputs."""
    return held_out_errors(prepared(frame.join(selected, "zone")), {"selected": ALL_INPUTS}).drop("fit", "n", "mse")


def algorithm_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Test errors of seven learners per zone on the inputs that the ablation's votes keep."""
    frame = training_frame(spark, root)
    return benchmark(frame, written(selected_inputs(step_votes(with_votes(ablation_metrics(frame))), frame), "selected"))


def summarise(scores: DataFrame, votes: DataFrame) -> DataFrame:
    """Per zone the learner with the lowest RMSE (ties: by name), and how far its RMSE fell over the ablation, in percent."""
    best = scores.where(F.col("rmse").isNotNull()).groupBy("zone").agg(F.min(F.struct("rmse", "learner", "r2")).alias("b")).select(
        "zone", F.col("b.learner").alias("learner"), F.col("b.rmse").alias("rmse"), F.col("b.r2").alias("r2"))
    ends = votes.groupBy("zone", "learner").agg(F.min_by("rmse", "step").alias("first"), F.max_by("rmse", "step").alias("last"))
    gain = 100 * F.try_divide(F.col("first") - F.col("last"), F.col("first"))
    return best.join(ends, ["zone", "learner"], "left").select("zone", "learner", "rmse", "r2", gain.alias("rmse_gain_percent"))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the best learner, its errors and what the inputs gained it."""
    frame = training_frame(spark, root)
    votes = written(with_votes(ablation_metrics(frame)), "ablation")
    return summarise(benchmark(frame, selected_inputs(step_votes(votes), frame)), votes)


def forest_importance(frame: DataFrame, selected: DataFrame, trees: int = 200) -> DataFrame:
    """Share of each selected input in the error's fall over a random forest of the zone's training rows."""
    def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        cols = list(rows["selected"].iloc[0])
        shares = forest.importances(forest.fit(filled_inputs(rows, cols), rows["demand"].to_numpy(float), trees, bootstrap=True))
        return pd.DataFrame({"zone": rows["zone"].iloc[0], "input": cols, "importance": shares})

    train = frame.where(F.col("split") == "train").join(selected, "zone")
    return split_groups(train, ["importance"]).groupBy("zone", "fit").applyInPandas(fit_group, "zone string, input string, importance double")


def every_input(frame: DataFrame) -> DataFrame:
    return frame.select("zone").distinct().withColumn("selected", F.array(*[F.lit(c) for c in ALL_INPUTS]))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the importance of every input but the target's lags in a forest of 200 trees; a zone's shares sum to 1."""
    frame = training_frame(spark, root)
    return forest_importance(frame, every_input(frame))


def ranked(importance: DataFrame, per_zone: int = 15, overall: int = 20) -> DataFrame:
    """The ``overall`` inputs with the highest mean importance in any order of zones, and each zone's first ``per_zone``.

    One row per zone and input in either list: its rank in the zone, its overall rank and its importance.
    """
    means = importance.groupBy("input").agg(F.avg("importance").alias("mean_importance"))
    best = means.orderBy(F.desc("mean_importance"), "input").limit(overall)
    best = best.withColumn("overall_rank", F.row_number().over(Window.orderBy(F.desc("mean_importance"), "input")))
    rows = top_n(importance, ["zone"], [F.desc("importance"), F.col("input")], len(ALL_INPUTS), "zone_rank").join(best, "input", "left")
    return rows.where((F.col("zone_rank") <= per_zone) | F.col("overall_rank").isNotNull()).select(
        "zone", "input", "importance", "zone_rank", "overall_rank", "mean_importance")


def importance_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's 15 leading inputs, and the 20 leading ones over all zones, with their importance per zone."""
    return ranked(written(feature_importance(spark, root), "importance"))


def with_folds(frame: DataFrame) -> DataFrame:
    """Adds the fold of each training row; test rows have none."""
    folds = modelling.fold_assignment(frame.where(F.col("split") == "train"), ["zone"]).select("zone", "date", "fold")
    return frame.join(folds, ["zone", "date"], "left")


def cross_predictions(rows: DataFrame, names: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """One column of predictions per learner: for training rows by the model that didn't see them, for test rows the models' mean."""
    columns = EVERY_COLUMN + extra
    models = written(fitted(rows, columns, {"all": ALL_INPUTS + extra}, names, crossed=True), "fold-models")
    of_learner = F.map_from_entries(F.transform("fits", lambda f: F.struct(f["learner"], f["prediction"])))
    return predicted(rows, columns, models).select("zone", "date", "split", "demand", *[of_learner[name].alias(name) for name in names])


def first_layer(rows: DataFrame) -> DataFrame:
    return cross_predictions(rows, tuple(LEARNERS))


def second_layer(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Three learners on the inputs and the first layer's seven predictions, over the same folds."""
    rows = rows.join(first.select("zone", "date", *LEARNERS), ["zone", "date"])
    if "selected" in rows.columns:
        rows = rows.withColumn("selected", F.concat("selected", F.array(*[F.lit(name) for name in LEARNERS])))
    return cross_predictions(rows, STACKED, tuple(LEARNERS))


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of seven learners for every zone day, none by a model trained on that day."""
    return first_layer(prepared(with_folds(training_frame(spark, root))))


def stack_layer(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the stacked learners for every zone day, none by a model trained on that day."""
    rows = prepared(with_folds(training_frame(spark, root)))
    return second_layer(rows, written(first_layer(rows), "first-layer"))


def blend_weights(predictions: DataFrame, names: tuple[str, ...] = STACKED) -> DataFrame:
    """Weights per zone that greedily lower the squared error of the training rows' held-out predictions.

    Each round tries every unused model at the weight of all earlier ones together and keeps the best
    if the error falls. One aggregation gives the products of residuals; the rounds are expressions.
    """
    n = range(len(names))
    residual = [F.col(name) - F.col("demand") for name in names]
    sums = predictions.where(F.col("split") == "train").groupBy("zone").agg(
        *[F.avg(residual[i] * residual[j]).alias(f"c{i}{j}") for i in n for j in n])

    def candidate(weights: list[Column]) -> Column:
        error = sum(weights[i] * weights[j] * F.col(f"c{i}{j}") for i in n for j in n)
        return F.struct(error.alias("error"), F.array(*weights).alias("weights"))
    best = sums.withColumn("best", F.array_min(F.array(*[candidate([F.lit(float(i == k)) for i in n]) for k in n])))
    for _ in names[1:]:
        used = [F.col("best.weights")[i] for i in n]
        tried = F.array(*[F.when(used[k] == 0, candidate([(used[i] + float(i == k)) / 2 for i in n])) for k in n])
        best = best.withColumn("next", F.array_min(tried)).withColumn(
            "best", F.when(F.col("next.error") < F.col("best.error"), F.col("next")).otherwise(F.col("best")))
    return best.select("zone", *[F.col("best.weights")[i].alias(f"{name}_weight") for i, name in enumerate(names)])


def blended(predictions: DataFrame) -> DataFrame:
    """The weighted prediction and its residual for every zone day."""
    value = sum(F.col(name) * F.col(f"{name}_weight") for name in STACKED)
    return predictions.join(blend_weights(predictions), "zone").select(
        "zone", "date", "split", "demand", value.alias("prediction"), (F.col("demand") - value).alias("residual"))


def greedy_blend(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the weights of the stacked learners in the final blend."""
    return blend_weights(stack_layer(spark, root))


def ensemble_report(rows: DataFrame) -> DataFrame:
    """Errors per zone and split, with the mean and spread of the residuals."""
    spread = rows.groupBy("zone", "split").agg(F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("sd_residual"))
    return regression_metrics(rows, ["zone", "split"], "demand", "prediction").join(spread, ["zone", "split"])


def stacked_ensemble_training(spark: SparkSession, root: str) -> DataFrame:
    """Trains the three layers per zone and reports errors; those of the training rows are of held-out predictions."""
    return ensemble_report(blended(written(stack_layer(spark, root), "second-layer")))


def experiments_run(spark: SparkSession, root: str) -> DataFrame:
    """All experiments in one run on the inputs that the ablation keeps; returns where each report table lies and its rows."""
    folder = run_folder(spark, "experiments")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))
    frame = training_frame(spark, root)
    votes = saved(with_votes(ablation_metrics(frame)), "ablation")
    selected = saved(selected_inputs(step_votes(votes), frame), "selected_inputs")
    scores = saved(benchmark(frame, selected), "benchmark")
    rows = saved(prepared(with_folds(frame.join(selected, "zone"))), "ensemble_rows")
    importance = saved(removal_shares(rows, EVERY_COLUMN), "importance")
    first = saved(first_layer(rows), "first_layer")
    ensemble = saved(blended(saved(second_layer(rows, first), "second_layer")), "ensemble_predictions")
    reports = {"ablation": votes, "selected_inputs": selected, "benchmark": scores, "importance": importance,
               "summary": saved(summarise(scores, votes), "summary"), "curves": saved(curves(votes), "curves"),
               "rankings": saved(ranked(importance), "rankings"),
               "ensemble_predictions": ensemble, "ensemble": saved(ensemble_report(ensemble), "ensemble"),
               "stationarity": saved(diagnostics.stationarity_report(spark, root), "stationarity"),
               "lags": saved(diagnostics.lag_recommendations(spark, root), "lags")}
    counts = [table.select(F.lit(name).alias("report"), F.lit(os.path.join(folder, name)).alias("path")).groupBy("report", "path").count()
              for name, table in reports.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
