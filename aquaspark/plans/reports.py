"""Report jobs: consolidated forecasts and their review, drift and restriction profiles, tuning tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaspark.operators import reports as R
from aquaspark.plans import features, ingest
from aquaspark.plans.common import (BASELINE_LONG_CTE, DEMAND_LONG_CTE, PRIOR_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE,
                                    ZONES_CTE, with_ctes)
from aquaspark.sources.tables import read_table

HISTORY_START = dt.date(2006, 1, 1)
TRAINING_END = dt.date(2024, 8, 31)
DRIFT_CUTOFF = dt.date(2019, 12, 31)
REVIEW_START, REVIEW_END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def _lit_date(d: dt.date):
    return F.lit(d).cast("date")


def _history(spark, root) -> DataFrame:
    tj = features.observed_target_join(spark, root)
    return tj.where(F.col("date").between(_lit_date(HISTORY_START), _lit_date(TRAINING_END))) \
        .withColumn("split", F.when(F.col("date") <= _lit_date(DRIFT_CUTOFF), "train").otherwise("test"))


HISTORY_CTE = """history as (
    select *, case when date <= date '2019-12-31' then 'train' else 'test' end as split
    from target_join where date between date '2006-01-01' and date '2024-08-31')"""
_TJ = [ZONES_CTE, BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE, HISTORY_CTE]


def split_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, either side of 2019-12-31: rows, date range, demand mean and spread, missing days."""
    h = _history(spark, root)
    return h.groupBy("zone", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("demand").alias("mean_demand"), F.stddev_samp("demand").alias("std_demand"),
        F.count_if(F.col("demand").isNull()).alias("n_missing"))


SPLIT_DRIFT_SQL = with_ctes(*_TJ, body="""
select zone, split, count(*) as n_rows, min(date) as first_date, max(date) as last_date, avg(demand) as mean_demand,
       stddev_samp(demand) as std_demand, count(*) filter (where demand is null) as n_missing
from history group by zone, split""")


def restriction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days at each restriction level per zone and side, with the side's mean level and share above 1."""
    h = _history(spark, root).select("zone", "split", F.col("restriction_level").alias("level"))
    counts = h.groupBy("zone", "split", "level").count().withColumnRenamed("count", "n_days")
    w = Window.partitionBy("zone", "split")
    total = F.sum("n_days").over(w)
    return counts.select("zone", "split", "level", "n_days",
                         (F.sum(F.col("n_days") * F.col("level")).over(w) / total).alias("mean_level"),
                         (F.sum(F.when(F.col("level") > 1, F.col("n_days")).otherwise(0)).over(w) / total).alias("share_above_1"))


RESTRICTION_PROFILE_SQL = with_ctes(*_TJ, body="""
select zone, split, restriction_level as level, count(*) as n_days,
       any_value(ml) as mean_level, any_value(sa) as share_above_1
from (select *, avg(restriction_level) over (partition by zone, split) as ml,
             avg((restriction_level > 1)::int) over (partition by zone, split) as sa from history)
group by zone, split, restriction_level""")


def unrestricted_shift(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand on days at level 1 or below, before and after the cutoff, and the absolute shift."""
    h = _history(spark, root).where((F.col("restriction_level") <= 1) & F.col("demand").isNotNull())
    agg = h.groupBy("zone").agg(F.avg(F.when(F.col("split") == "train", F.col("demand"))).alias("train_mean"),
                                F.avg(F.when(F.col("split") == "test", F.col("demand"))).alias("test_mean"))
    return agg.withColumn("abs_shift", F.abs(F.col("test_mean") - F.col("train_mean")))


UNRESTRICTED_SHIFT_SQL = with_ctes(*_TJ, body="""
select zone, avg(demand) filter (where split = 'train') as train_mean, avg(demand) filter (where split = 'test') as test_mean,
       abs(avg(demand) filter (where split = 'test') - avg(demand) filter (where split = 'train')) as abs_shift
from history where restriction_level <= 1 and demand is not null group by zone""")


def consolidated_forecasts_long(spark: SparkSession, root: str) -> DataFrame:
    return R.consolidated_long(ingest.prior_forecasts_parsed(spark, root))


CONSOLIDATED_CTE = """consolidated as (
    select zone, date, coalesce(avg(prediction) filter (where period = 'recent'), avg(prediction) filter (where period = 'training'),
           avg(prediction) filter (where period = 'historical'),
           avg(prediction) filter (where period not in ('recent', 'training', 'historical'))) as prediction
    from prior where zone is not null and date is not null and prediction is not null group by zone, date)"""
_CONS = [ZONES_CTE, PRIOR_CTE, CONSOLIDATED_CTE]


def consolidate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Date-by-zone table of the stitched earlier predictions, one column per zone in zone order."""
    zones = [r.zone for r in ingest.zones_of(spark, root).select("zone").orderBy("zone").collect()]
    return R.widen(consolidated_forecasts_long(spark, root), ["date"], "zone", zones, "prediction")


def forecast_review(spark: SparkSession, root: str) -> DataFrame:
    """Earlier predictions for 2023-2024 lined up with observed demand and the restriction level."""
    c = consolidated_forecasts_long(spark, root).where(F.col("date").between(_lit_date(REVIEW_START), _lit_date(REVIEW_END)))
    out = c.join(ingest.observed_demand_long(spark, root).withColumnRenamed("demand", "observed"), ["zone", "date"], "left")
    out = out.join(ingest.restriction_calendar(spark, root), "date", "left")
    return out.select("zone", "date", "prediction", "observed", "level")


FORECAST_REVIEW_SQL = with_ctes(*_CONS, DEMAND_LONG_CTE, RESTRICTIONS_CTE, body="""
select c.zone, c.date, c.prediction, d.demand as observed, r.level
from consolidated c left join demand_long d on d.zone = c.zone and d.date = c.date left join restrictions r on r.date = c.date
where c.date between date '2023-01-01' and date '2024-12-31'""")


def _scored_rows(spark, root) -> DataFrame:
    c = consolidated_forecasts_long(spark, root)
    d = ingest.observed_demand_long(spark, root)
    rows = c.join(d, ["zone", "date"]).where(F.col("demand").isNotNull() & F.col("prediction").isNotNull())
    period = (F.when(F.col("date").between(_lit_date(HISTORY_START), _lit_date(TRAINING_END)), "training")
              .when(F.col("date") > _lit_date(TRAINING_END), "recent"))
    return rows.withColumn("period", period).where(F.col("period").isNotNull())


SCORED_CTE = """scored as (
    select c.zone, c.date, c.prediction, d.demand,
           case when c.date between date '2006-01-01' and date '2024-08-31' then 'training'
                when c.date > date '2024-08-31' then 'recent' end as period
    from consolidated c join demand_long d on d.zone = c.zone and d.date = c.date
    where c.date >= date '2006-01-01')"""


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """n, MSE, RMSE, MAE and R2 of earlier predictions against observed demand per zone and period."""
    return R.regression_metrics(_scored_rows(spark, root), ["zone", "period"], "demand", "prediction")


FORECAST_ERROR_METRICS_SQL = with_ctes(*_CONS, DEMAND_LONG_CTE, SCORED_CTE, body="""
select zone, period, count(*) as n, avg((demand - prediction) ^ 2) as mse, sqrt(avg((demand - prediction) ^ 2)) as rmse,
       avg(abs(demand - prediction)) as mae,
       case when var_pop(demand) > 0 then 1 - avg((demand - prediction) ^ 2) / var_pop(demand) end as r2
from scored group by zone, period""")


def residual_table(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth, prediction and residual per zone and day, labelled by split."""
    s = _scored_rows(spark, root)
    return s.select("zone", "date", F.col("period").alias("split"), F.col("demand").alias("ground_truth"), "prediction",
                    (F.col("demand") - F.col("prediction")).alias("residual"))


RESIDUAL_TABLE_SQL = with_ctes(*_CONS, DEMAND_LONG_CTE, SCORED_CTE, body="""
select zone, date, period as split, demand as ground_truth, prediction, demand - prediction as residual from scored""")


def calibration_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of prediction on observed demand per zone and split, with the observed range."""
    return R.least_squares_line(residual_table(spark, root), ["zone", "split"], "prediction", "ground_truth") \
        .select("zone", "split", "slope", "intercept", "min_ground_truth", "max_ground_truth") \
        .withColumnsRenamed({"min_ground_truth": "min_truth", "max_ground_truth": "max_truth"})


CALIBRATION_LINE_SQL = with_ctes(*_CONS, DEMAND_LONG_CTE, SCORED_CTE, body="""
select zone, period as split,
       case when count(*) >= 2 and var_pop(demand) > 0 then covar_pop(prediction, demand) / var_pop(demand) end as slope,
       case when count(*) >= 2 and var_pop(demand) > 0 then avg(prediction) - covar_pop(prediction, demand) / var_pop(demand) * avg(demand) end as intercept,
       min(demand) as min_truth, max(demand) as max_truth
from scored group by zone, period""")


def _completed_trials(spark, root) -> DataFrame:
    t = read_table(spark, root, "tuning_trials")
    return t.where((F.col("status") == "Completed") & F.col("objective_mse").isNotNull())


def tuning_leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top ``n`` completed trials per zone by validation objective, and each zone's best."""
    top = R.top_n(_completed_trials(spark, root), ["zone_folder"], [F.col("objective_mse"), F.col("trial_name")], n)
    return top.select("zone_folder", F.col("rank").cast("int"), "trial_name", "candidate", "objective_mse",
                      (F.col("rank") == 1).alias("is_best"))


TUNING_LEADERBOARD_SQL = """
select zone_folder, rank::int as rank, trial_name, candidate, objective_mse, rank = 1 as is_best
from (select *, row_number() over (partition by zone_folder order by objective_mse, trial_name) as rank
      from tuning_trials where status = 'Completed' and objective_mse is not null)
where rank <= 20"""


def candidate_zone_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Best objective per recipe and zone, with per-zone statistics over the recipes."""
    best = _completed_trials(spark, root).groupBy("candidate", "zone_folder").agg(F.min("objective_mse").alias("best_mse"))
    stats = best.groupBy("zone_folder").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.avg("best_mse").alias("mean_best"), F.stddev_samp("best_mse").alias("std_best"),
        F.min("best_mse").alias("min_best"), F.median("best_mse").alias("median_best"), F.max("best_mse").alias("max_best"))
    return best.join(stats, "zone_folder").select("candidate", "zone_folder", "best_mse", "n_candidates", "mean_best",
                                                  "std_best", "min_best", "median_best", "max_best")


CANDIDATE_ZONE_MATRIX_SQL = """
with best as (select candidate, zone_folder, min(objective_mse) as best_mse from tuning_trials
              where status = 'Completed' and objective_mse is not null group by all),
stats as (select zone_folder, count(*) as n_candidates, avg(best_mse) as mean_best, stddev_samp(best_mse) as std_best,
                 min(best_mse) as min_best, median(best_mse) as median_best, max(best_mse) as max_best from best group by all)
select b.candidate, b.zone_folder, b.best_mse, s.n_candidates, s.mean_best, s.std_best, s.min_best, s.median_best, s.max_best
from best b join stats s using (zone_folder)"""


def _kept_categories(trials: DataFrame, min_count: int) -> DataFrame:
    counts = trials.groupBy("candidate").count()
    return counts.where(F.col("count") >= min_count)


def threshold_one_hot(spark: SparkSession, root: str, min_count: int = 200) -> DataFrame:
    """One indicator per trial and frequent recipe; trials of rare recipes get all zeros."""
    trials = read_table(spark, root, "tuning_trials")
    kept = _kept_categories(trials, min_count).select(F.sort_array(F.collect_list("candidate"))).scalar()
    return trials.select("trial_name", "candidate", F.explode(kept).alias("category")).select(
        "trial_name", "category", (F.col("candidate") == F.col("category")).cast("int").alias("indicator"))


THRESHOLD_ONE_HOT_SQL = """
with kept as (select candidate as category from tuning_trials group by candidate having count(*) >= 200)
select t.trial_name, k.category, (t.candidate = k.category)::int as indicator from tuning_trials t, kept k"""


def threshold_ordinal(spark: SparkSession, root: str, min_count: int = 200) -> DataFrame:
    """Integer code per trial: frequent recipes 1, 2, ... by descending count; rare ones share 0."""
    trials = read_table(spark, root, "tuning_trials")
    codes = _kept_categories(trials, min_count).select(
        "candidate", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("candidate"))).alias("code"))
    out = trials.select("trial_name", "candidate").join(codes, "candidate", "left")
    return out.select("trial_name", "candidate", F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"))


THRESHOLD_ORDINAL_SQL = """
with codes as (select candidate, row_number() over (order by count(*) desc, candidate) as code
               from tuning_trials group by candidate having count(*) >= 200)
select t.trial_name, t.candidate, coalesce(c.code, 0)::int as code from tuning_trials t left join codes c using (candidate)"""
