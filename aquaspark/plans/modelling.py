"""Modelling jobs on the observed zone panel: splits, folds, least-squares fits and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaspark.models import isolation, linear
from aquaspark.operators import features as feat
from aquaspark.operators.encode import impute_with_indicator
from aquaspark.operators.reports import regression_metrics
from aquaspark.plans import features, ingest, scenario_jobs
from aquaspark.plans.common import (BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE, WEATHER_DAILY_CTE,
                                    ZONES_CTE, with_ctes)
from aquaspark.session import run_folder, written
from aquaspark.sources.scenarios import computed

HISTORY_START = dt.date(2006, 1, 1)
TRAINING_END = dt.date(2024, 8, 31)
SEED = 42


def seeded_order(seed: int, *cols: str):
    """A repeatable pseudo-random order: md5 of the seed and the row's key."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def _observed_rows(spark, root) -> DataFrame:
    return features.observed_target_join(spark, root).where(F.col("demand").isNotNull())


def split_by_time(spark: SparkSession, root: str, p: float = 0.7) -> DataFrame:
    """Per zone in date order, the first floor(n * p) days train and the rest test."""
    rows = _observed_rows(spark, root)
    w = Window.partitionBy("zone").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    return rows.select("zone", "date", F.when(F.row_number().over(w) <= F.floor(n * p), "train").otherwise("test").alias("split"))


_TJ = [ZONES_CTE, BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE]

SPLIT_BY_TIME_SQL = with_ctes(*_TJ, body="""
select zone, date, case when row_number() over (partition by zone order by date) <= floor(count(*) over (partition by zone) * 0.7)
       then 'train' else 'test' end as split
from target_join where demand is not null""")


def stratified_split(rows: DataFrame, keys, stratum: str, p: float = 0.7, seed: int = SEED, id_col: str = "date") -> DataFrame:
    """Seeded split: in each (keys, stratum) group of m rows, round(p * m) rows train."""
    g = [*keys, stratum]
    w = Window.partitionBy(*g).orderBy(seeded_order(seed, *keys, id_col), id_col)
    m = F.count(F.lit(1)).over(Window.partitionBy(*g))
    return rows.withColumn("split", F.when(F.row_number().over(w) <= F.floor(m * p + 0.5), "train").otherwise("test"))


def split_stratified(spark: SparkSession, root: str, p: float = 0.7, seed: int = SEED) -> DataFrame:
    """Seeded random 70/30 split per zone, stratified by restriction level."""
    rows = _observed_rows(spark, root).select("zone", "date", F.coalesce("restriction_level", F.lit(0)).alias("restriction_level"))
    return stratified_split(rows, ["zone"], "restriction_level", p, seed).select("zone", "date", "restriction_level", "split")


def fold_assignment(rows: DataFrame, keys, k: int = 5, seed: int = SEED, id_col: str = "date") -> DataFrame:
    """Fold 1..k per row: rows of each key group in a seeded shuffled order, dealt round-robin."""
    w = Window.partitionBy(*keys).orderBy(seeded_order(seed + 1, *keys, id_col), id_col)
    return rows.withColumn("fold", (F.pmod(F.row_number().over(w) - 1, F.lit(k)) + 1).cast("int"))


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Shuffled near-equal five-fold assignment of each zone's training rows."""
    train = split_stratified(spark, root).where(F.col("split") == "train")
    return fold_assignment(train, ["zone"], k, seed).select("zone", "date", "fold")


def _weather_terms(spark, root):
    return ingest.observed_weather_daily(spark, root)


LINEAR_TERMS = ["tmax", "sun", "pe"]


def linear_fit_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients per zone of demand on temperature, sunshine and evaporation."""
    rows = features.observed_target_join(spark, root).join(_weather_terms(spark, root), "date")
    rows = rows.where(F.col("date").between(F.lit(HISTORY_START), F.lit(TRAINING_END)))
    model = linear.fit_ols(rows, ["zone"], LINEAR_TERMS, "demand", least_rows=len(LINEAR_TERMS) + 1)
    return linear.coefficient_rows(model, ["zone"], LINEAR_TERMS)


def _cramer3_sql() -> str:
    """Coefficients of a 3-regressor least-squares fit from centred moments by Cramer's rule."""
    s = {(i, j): f"covar_pop({a}, {b})" for i, a in enumerate(LINEAR_TERMS) for j, b in enumerate(LINEAR_TERMS)}
    c = [f"covar_pop({a}, demand)" for a in LINEAR_TERMS]

    def det(m):
        return (f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]})) - ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) "
                f"- ({m[1][2]}) * ({m[2][0]})) + ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))")
    base = [[s[(i, j)] for j in range(3)] for i in range(3)]
    d = det(base)
    cols = []
    for k in range(3):
        mk = [[c[i] if j == k else base[i][j] for j in range(3)] for i in range(3)]
        cols.append(f"{det(mk)} / {d}")
    return cols


def _linear_fit_sql() -> str:
    b = _cramer3_sql()
    intercept = "avg(demand) - (" + " + ".join(f"({b[i]}) * avg({t})" for i, t in enumerate(LINEAR_TERMS)) + ")"
    ok = "count(*) >= 4"
    terms = [("intercept", intercept)] + [(t, b[i]) for i, t in enumerate(LINEAR_TERMS)]
    return with_ctes(*_TJ, WEATHER_DAILY_CTE, """rows as (
        select t.zone, t.date, t.demand, w.tmax, w.sun, w.pe from target_join t join weather_daily w using (date)
        where t.date between date '2006-01-01' and date '2024-08-31'
          and t.demand is not null and w.tmax is not null and w.sun is not null and w.pe is not null)""",
                     body=" union all ".join(f"select zone, '{name}' as term, case when {ok} then {e} end as coefficient, count(*) as n_rows "
                                             f"from rows group by zone" for name, e in terms))


LINEAR_FIT_BY_ZONE_SQL = _linear_fit_sql()

FORECAST_TERMS = ["tmax", "sun", "pe", "kerburnrain", "aquifer"]


def recent_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone least-squares models (intercept and coefficient array) on observed days up to the cutoff."""
    weather = ingest.observed_weather_daily(spark, root)
    demand = ingest.observed_demand_long(spark, root)
    train = demand.join(weather, "date").where(F.col("date") <= F.lit(TRAINING_END))
    return linear.fit_ols(train, ["zone"], FORECAST_TERMS, "demand").where(F.col("coef").isNotNull())


def forecast_from_daily(daily_weather: DataFrame, zone_days: DataFrame, models: DataFrame) -> DataFrame:
    """(zone, date, prediction) for every zone day after the cutoff with all model inputs present.

    ``zone_days`` lists the (zone, date) pairs of the extract; weather joins on the date and the
    model row (one small row per zone, broadcast) joins on exact zone equality.
    """
    later = daily_weather.where(F.col("date") > F.lit(TRAINING_END))
    for f in FORECAST_TERMS:
        later = later.where(F.col(f).isNotNull())
    rows = zone_days.select("zone", "date").join(later, "date")
    scored = rows.join(F.broadcast(models.select("zone", "intercept", "coef")), "zone")
    return scored.select("zone", "date", linear.linear_prediction(FORECAST_TERMS).alias("prediction"))


def recent_forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Per zone least squares on observed days up to the cutoff, predicting every later weather day."""
    return forecast_from_daily(ingest.observed_weather_daily(spark, root), ingest.observed_baseline_long(spark, root),
                               recent_linear_models(spark, root))


def forecast_wide(forecast: DataFrame, zones: list[str]) -> DataFrame:
    """Date-by-zone table of predictions, zones as columns in the given order."""
    return forecast.groupBy("date").pivot("zone", zones).agg(F.first("prediction")).orderBy("date")


def observed_zone_features(spark: SparkSession, root: str) -> DataFrame:
    """Whole scoring-input job: the 36 inputs per zone for days after the cutoff, written partitioned by zone."""
    out = run_folder(spark, "observed_zone_features")
    table = features.zone_feature_table(spark, root).where(F.col("date") > F.lit(TRAINING_END))
    table.write.mode("overwrite").partitionBy("zone").parquet(out)
    return spark.read.parquet(out)


SCENARIO_MODEL_TERMS = [f for f in feat.MODEL_FEATURES if f != "restriction_level"]


def score_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Score every not-yet-complete scenario, replicate and zone day with that zone's model.

    The per-zone model is least squares on the observed history over the scenario-available
    inputs. Each zone's model travels in the small zone array that the days are exploded over, so
    no scenario row is shuffled by zone; the prediction is a dot product evaluated in the JVM.
    """
    hist = features.zone_feature_table(spark, root).where(F.col("date").between(F.lit(HISTORY_START), F.lit(TRAINING_END)))
    model = linear.fit_ols(hist, ["zone"], SCENARIO_MODEL_TERMS, "demand", ridge=1e-6)
    model = written(model.where(F.col("coef").isNotNull()).select("zone", F.struct("intercept", "coef").alias("model")), "zone-models")
    complete = scenario_jobs.pair_states(spark, root, scored_only=True).where("complete")
    done = written(complete.groupBy("scenario").agg(F.collect_set("zone").alias("done_zones")), "done-zones")
    rows = scenario_jobs.scenario_feature_frame(spark, root, numbered=False, models=model, done=done)
    rows = rows.select("scenario", "replicate", "zone", "date", *SCENARIO_MODEL_TERMS, "model.*")
    return computed(rows, "prediction", linear.linear_prediction(SCENARIO_MODEL_TERMS)).select("scenario", "replicate", "zone", "date", "prediction")


def _history_panel(spark: SparkSession, root: str) -> DataFrame:
    return features.zone_feature_table(spark, root).where(
        F.col("date").between(F.lit(HISTORY_START), F.lit(TRAINING_END)) & F.col("demand").isNotNull())


def prediction_power(spark: SparkSession, root: str, bins: int = 20, p: float = 0.8, seed: int = SEED) -> DataFrame:
    """Single-feature predictive power in [0, 1] per zone and candidate feature.

    Rows split 80/20 per zone, stratified by restriction level. On the training rows each
    feature is cut at its approximate quantiles (up to ``bins`` bins) and each bin predicts the
    mean demand of its training rows (the zone's training mean for an empty bin). Power is
    ``max(0, 1 - SSE / SST)`` of those predictions on the test rows. All features are handled in
    one unpivoted frame, keyed by (zone, feature), so the work is a few aggregations and joins.
    """
    panel = _history_panel(spark, root).withColumn("_stratum", F.coalesce(F.col("restriction_level"), F.lit(0)))
    rows = stratified_split(panel, ["zone"], "_stratum", p, seed)
    cols = list(feat.MODEL_FEATURES)
    long = rows.select("zone", "date", "demand", "split", *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(["zone", "date", "demand", "split"], cols, "feature", "value").where(F.col("value").isNotNull())
    probs = [i / bins for i in range(1, bins)]
    train = long.where(F.col("split") == "train")
    edges = train.groupBy("zone", "feature").agg(F.array_distinct(F.percentile_approx("value", probs, 10000)).alias("edges"),
                                                 F.avg("demand").alias("train_mean"))
    binned = long.join(edges, ["zone", "feature"]).withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    means = binned.where(F.col("split") == "train").groupBy("zone", "feature", "bin").agg(F.avg("demand").alias("bin_mean"))
    test = binned.where(F.col("split") == "test").join(means, ["zone", "feature", "bin"], "left") \
        .withColumn("pred", F.coalesce("bin_mean", "train_mean"))
    err = F.col("demand") - F.col("pred")
    scored = test.groupBy("zone", "feature").agg(F.sum(err * err).alias("sse"), (F.var_pop("demand") * F.count(F.lit(1))).alias("sst"),
                                                 F.count(F.lit(1)).alias("n_test"))
    power = F.when(F.col("sst") > 0, F.greatest(F.lit(0.0), 1 - F.col("sse") / F.col("sst"))).otherwise(F.lit(0.0))
    return scored.select("zone", "feature", power.alias("prediction_power"), "n_test")


K_FOLDS = 5


def fold_models(rows: DataFrame, keys: list[str], terms: list[str], y: str = "demand", k: int = K_FOLDS) -> DataFrame:
    """One least-squares model per key and fold, each trained on the rows of the other folds.

    Each row is repeated once for every fold model it trains (k - 1 copies), so all k x keys
    models come out of one aggregation keyed by (keys, fold).
    """
    others = F.filter(F.array(*[F.lit(i) for i in range(1, k + 1)]), lambda f: f != F.col("fold"))
    exploded = rows.withColumn("model_fold", F.explode(others))
    models = linear.fit_ols(exploded, [*keys, "model_fold"], terms, y, ridge=1e-6)
    return models.withColumnRenamed("model_fold", "fold").withColumn("weight", F.lit(1.0 / k)) \
        .withColumn("features", F.array(*[F.lit(t) for t in terms]))


def with_metrics(models: DataFrame, rows: DataFrame, terms: list[str]) -> DataFrame:
    """``models`` with RMSE, MAE and R^2 of each on the fold of ``rows`` that it was not trained on."""
    scored = rows.join(models.select("zone", "fold", "intercept", "coef"), ["zone", "fold"]).withColumn("prediction", linear.linear_prediction(terms))
    errors = regression_metrics(scored.where(F.col("prediction").isNotNull()), ["zone", "fold"], "demand", "prediction")
    return models.join(errors.select("zone", "fold", "rmse", "mae", "r2"), ["zone", "fold"], "left")


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table (keys, fold, weight, feature order, intercept, coefficients, metrics) as Parquet."""
    models.write.mode("overwrite").partitionBy("zone").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ensemble_prediction(models: DataFrame, rows: DataFrame, terms: list[str]) -> DataFrame:
    """Weighted mean of the fold models' predictions per (zone, date).

    The fold models of a zone are packed into one array (sorted by fold) and joined to the rows
    on exact zone equality; the weighted sum runs over that array in fold order, so the result
    is the same number on every run and the scoring rows are never multiplied by the folds.
    """
    packed = models.groupBy("zone").agg(F.sort_array(F.collect_list(F.struct("fold", "weight", "intercept", "coef"))).alias("_m"))
    x = F.array(*[F.col(t).cast("double") for t in terms])

    def one(m):
        dot = F.aggregate(F.zip_with(m["coef"], x, lambda b, v: b * v), m["intercept"], lambda a, v: a + v)
        return dot * m["weight"]
    total = F.aggregate(F.transform("_m", one), F.lit(0.0), lambda a, v: a + v)
    weights = F.aggregate(F.transform("_m", lambda m: m["weight"]), F.lit(0.0), lambda a, v: a + v)
    return rows.join(F.broadcast(packed), "zone").select("zone", "date", (total / weights).alias("prediction"))


def save_load_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit fold models per zone, persist them, reload them and score the test rows with both.

    The saved table also tells how well each model does on the days that it never saw.
    Returns (zone, date, prediction, reloaded_prediction, identical) for every test row with
    complete inputs; ``identical`` is true when the reloaded models give the same number.
    """
    terms = SCENARIO_MODEL_TERMS
    panel = _history_panel(spark, root)
    folds = assign_folds(spark, root).select("zone", "date", "fold")
    rows = panel.join(folds, ["zone", "date"])
    models = with_metrics(written(fold_models(rows, ["zone"], terms), "fitted-models"), rows, terms)
    path = run_folder(spark, "zone-fold-models")
    save_models(models, path)
    reloaded = load_models(spark, path)
    test = panel.join(split_stratified(spark, root).where(F.col("split") == "test").select("zone", "date"), ["zone", "date"])
    for t in terms:
        test = test.where(F.col(t).isNotNull())
    fitted = ensemble_prediction(models, test, terms)
    again = ensemble_prediction(reloaded, test, terms).withColumnRenamed("prediction", "reloaded_prediction")
    both = fitted.join(again, ["zone", "date"], "full")
    return both.withColumn("identical", F.coalesce(F.col("prediction") == F.col("reloaded_prediction"), F.lit(False)))


ANOMALY_FEATURES = ["aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain", "mean_demand"]


def anomalous_rows(spark: SparkSession, root: str, trees: int = 100, sample_size: int = 256) -> DataFrame:
    """Isolation-forest anomaly score per observed day; negative scores mark anomalies.

    Each day is described by the weather drivers and the mean observed demand over zones; a missing
    measure takes its mean over all days, so every day gets a score.
    """
    demand = ingest.observed_demand_long(spark, root).groupBy("date").agg(F.avg("demand").alias("mean_demand"))
    days = written(ingest.observed_weather_daily(spark, root).join(demand, "date", "left"), "observed-days")
    days = impute_with_indicator(days, days, ANOMALY_FEATURES)
    days = written(days.select("date", *[F.coalesce(f"{c}_filled", F.lit(0.0)).alias(c) for c in ANOMALY_FEATURES]), "filled-days")
    forest = isolation.fit(days, ANOMALY_FEATURES, "date", trees, sample_size)
    scored = days.select("date", *ANOMALY_FEATURES).withColumn("score", isolation.score_column(forest, ANOMALY_FEATURES, sample_size))
    return scored.select("date", "score", (F.col("score") < 0).alias("is_anomaly"))
