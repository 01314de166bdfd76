"""Diagnostic jobs on the zone demand series and the shared weather series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators import diagnostics as D
from aquaspark.operators import series as S
from aquaspark.plans import ingest
from aquaspark.plans.common import DEMAND_LONG_CTE, WEATHER_DAILY_CTE, ZONES_CTE, with_ctes
from aquaspark.plans.features import FILLED_RECHARGE_CTE, OBSERVED_KEYS, RECURRENCE_CTE

MAX_LAG = 30
WEATHER_SERIES = ["tmax", "sun", "pe", "aquifer"]


def with_differences(orig: DataFrame, keys: list[str], value: str = "x") -> DataFrame:
    """Stack the original series ('orig') and its first differences ('diff') under a ``transform`` key."""
    o = orig.where(F.col(value).isNotNull()).select(*keys, "date", value).withColumn("transform", F.lit("orig"))
    d = S.first_difference(orig, keys, value, "_d").select(*keys, "date", F.col("_d").alias(value)).withColumn("transform", F.lit("diff"))
    return o.unionByName(d)


def demand_series(spark: SparkSession, root: str) -> DataFrame:
    dl = ingest.observed_demand_long(spark, root).select("zone", "date", F.col("demand").alias("x"))
    return with_differences(dl, ["zone"])


def weather_series(spark: SparkSession, root: str) -> DataFrame:
    """(variable, date, x) for the weather drivers and the derived API and storage, NULLs dropped."""
    w = ingest.observed_weather_daily(spark, root)
    base = w.unpivot(["date"], WEATHER_SERIES, "variable", "x").where(F.col("x").isNotNull())
    filled = S.fill_series_mean(w.select("date", "aquifer"), OBSERVED_KEYS, ["aquifer"])
    rec = S.linear_reservoir(S.antecedent_precipitation_index(filled, OBSERVED_KEYS, "aquifer", "api"), OBSERVED_KEYS, "aquifer", "storage")
    derived = rec.unpivot(["date"], ["api", "storage"], "variable", "x").where(F.col("x").isNotNull())
    return with_differences(base.unionByName(derived), ["variable"])


def acf_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation at lags 0-30 of each zone's demand, original and differenced."""
    keys = ["zone", "transform"]
    return D.acf_rows(D.autocovariances(demand_series(spark, root), keys, "x", MAX_LAG), keys, MAX_LAG)


def _acov_ctes(keys: str, max_lag: int = MAX_LAG) -> list[str]:
    ks = [k.strip() for k in keys.split(",")]
    on = " and ".join(f"a.{k} = b.{k}" for k in ks)
    return [f"""e as (select {keys}, date, x - avg(x) over (partition by {keys}) as e,
        row_number() over (partition by {keys} order by date) as rn, count(*) over (partition by {keys}) as n from s)""",
            f"""g as (select {', '.join('a.' + k for k in ks)}, a.n, (a.rn - b.rn) as lag, sum(a.e * b.e) as g
        from e a join e b on {on} and a.rn - b.rn between 0 and {max_lag} group by all)""",
            f"""acf as (select {keys}, n, lag::int as lag, max(g) filter (where lag = 0) over (partition by {keys}) as g0, g from g)"""]


def _acf_sql(series_ctes: list[str], keys: str) -> str:
    return with_ctes(*series_ctes, *_acov_ctes(keys), body=f"""
select {keys}, lag, case when g0 <> 0 then g / g0 end as acf from acf where lag < n""")


DEMAND_SERIES_CTES = [ZONES_CTE, DEMAND_LONG_CTE, """s as (
    select zone, 'orig' as transform, date, demand as x from demand_long
    union all
    select zone, 'diff', date, demand - lag(demand) over (partition by zone order by date) from demand_long
    qualify lag(demand) over (partition by zone order by date) is not null)"""]

ACF_BY_SERIES_SQL = _acf_sql(DEMAND_SERIES_CTES, "zone, transform")


def pacf_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation at lags 1-30 of each zone's demand, original and differenced."""
    keys = ["zone", "transform"]
    return D.pacf_rows(D.autocovariances(demand_series(spark, root), keys, "x", MAX_LAG), keys, MAX_LAG)


def _orig_counts(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.where(F.col("transform") == "orig").groupBy(*keys).agg(F.count(F.lit(1)).alias("n_orig"))


def significant_lag_count(spark: SparkSession, root: str) -> DataFrame:
    """Significant autocorrelation lags 1-10 per zone series; 7 or more marks persistent memory."""
    series = demand_series(spark, root)
    acf = D.acf_rows(D.autocovariances(series, ["zone", "transform"], "x", 10), ["zone", "transform"], 10)
    acf = acf.join(_orig_counts(series, ["zone"]), "zone")
    return D.significant_lag_counts(acf, ["zone", "transform"])


SIGNIFICANT_LAG_COUNT_SQL = with_ctes(*DEMAND_SERIES_CTES, *_acov_ctes("zone, transform", 10), body="""
select a.zone, a.transform,
       (case when count(*) filter (where lag between 1 and 10 and lag < a.n) >= 10
             then count(*) filter (where lag between 1 and 10 and lag < a.n and g0 <> 0 and abs(g / g0) > 1.96 / sqrt(o.n)) else 0 end)::int as sig_lags,
       (case when count(*) filter (where lag between 1 and 10 and lag < a.n) >= 10
             then count(*) filter (where lag between 1 and 10 and lag < a.n and g0 <> 0 and abs(g / g0) > 1.96 / sqrt(o.n)) else 0 end) >= 7 as persistent
from acf a join (select zone, count(*) as n from s where transform = 'orig' group by zone) o using (zone)
group by a.zone, a.transform, o.n""")


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    """KPSS level-stationarity statistic, bandwidth and p-value per zone demand series."""
    return D.kpss(demand_series(spark, root), ["zone", "transform"], "x").select("zone", "transform", "stat", "lags", "p_value")


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic (constant, AIC lag order) and p-value per zone demand series."""
    return D.adf_test(demand_series(spark, root), ["zone", "transform"], "x")


def all_series(spark: SparkSession, root: str) -> DataFrame:
    """(series, variable, transform, date, x): each zone's demand and the shared weather series."""
    d = demand_series(spark, root).select(F.col("zone").alias("series"), F.lit("demand").alias("variable"), "transform", "date", "x")
    w = weather_series(spark, root).select(F.lit("weather").alias("series"), "variable", "transform", "date", "x")
    return d.unionByName(w)


def stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    """ADF and KPSS p-values, significant lags and the stationary verdict per series and transform."""
    keys = ["series", "variable", "transform"]
    s = all_series(spark, root)
    adf = D.adf_test(s, keys, "x").select(*keys, "adf_pvalue")
    kp = D.kpss(s, keys, "x").select(*keys, F.col("p_value").alias("kpss_pvalue"))
    acf = D.acf_rows(D.autocovariances(s, keys, "x", 10), keys, 10).join(_orig_counts(s, ["series", "variable"]), ["series", "variable"])
    sig = D.significant_lag_counts(acf, keys).select(*keys, "sig_lags")
    out = adf.join(kp, keys).join(sig, keys)
    return out.withColumn("stationary", F.coalesce((F.col("adf_pvalue") < 0.05) & (F.col("kpss_pvalue") > 0.05) & (F.col("sig_lags") < 7), F.lit(False)))


def lag_recommendations(spark: SparkSession, root: str, nlags: int = 20, report: int = 7) -> DataFrame:
    """Significant PACF lags 1-10 (first 7) and recommended lags (|pacf| > 0.05, lag <= 3) per variable; short series are tested up to half their length."""
    keys = ["series", "variable", "transform"]
    s = all_series(spark, root)
    verdict = stationarity_report(spark, root).where(F.col("transform") == "orig").select("series", "variable", F.col("stationary"))
    acov = D.autocovariances(s, keys, "x", nlags)
    pacf = D.pacf_rows(acov, keys, nlags, short_series=True).join(acov.select(*keys, "n"), keys)
    chosen = pacf.join(verdict, ["series", "variable"], "left").where(
        F.when(F.col("stationary"), F.col("transform") == "orig").otherwise(F.col("transform") == "diff"))
    band = F.lit(1.96) / F.sqrt(F.col("n"))
    sig = chosen.where(F.col("lag").between(1, 10) & (F.abs("pacf") > band))
    agg = sig.groupBy("series", "variable", "transform").agg(
        F.sort_array(F.collect_list(F.struct("lag", "pacf"))).alias("_s"))
    used = chosen.select("series", "variable", "transform").distinct()
    out = used.join(agg, ["series", "variable", "transform"], "left").withColumn("_s", F.coalesce("_s", F.array().cast("array<struct<lag:int,pacf:double>>")))
    first = F.slice("_s", 1, report)
    data_used = F.when(F.col("transform") == "orig", "original").otherwise("differenced")
    return out.select(
        "series", "variable", data_used.alias("data_used"),
        F.transform(first, lambda x: x["lag"]).alias("sig_pacf_lags"),
        F.transform(first, lambda x: x["pacf"]).alias("pacf_values"),
        F.transform(F.filter("_s", lambda x: (F.abs(x["pacf"]) > 0.05) & (x["lag"] <= 3)), lambda x: x["lag"]).alias("recommended_lags"))


def weather_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation at lags 0-30 of the weather drivers, API and storage, original and differenced."""
    keys = ["variable", "transform"]
    return D.acf_rows(D.autocovariances(weather_series(spark, root), keys, "x", MAX_LAG), keys, MAX_LAG)


WEATHER_SERIES_CTES = [WEATHER_DAILY_CTE, FILLED_RECHARGE_CTE, RECURRENCE_CTE, """base as (
    select variable, date, x from (unpivot (select date, tmax, sun, pe, aquifer from weather_daily) on tmax, sun, pe, aquifer
        into name variable value x) where x is not null
    union all
    select variable, date, x from (unpivot (select date, api, storage from recurrences) on api, storage into name variable value x))""",
    """s as (select variable, 'orig' as transform, date, x from base
    union all
    select variable, 'diff', date, x - lag(x) over (partition by variable order by date) from base
    qualify lag(x) over (partition by variable order by date) is not null)"""]

WEATHER_ACF_SQL = _acf_sql(WEATHER_SERIES_CTES, "variable, transform")
