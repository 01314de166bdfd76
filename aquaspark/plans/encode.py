"""Preprocessing jobs on the cleaned weather series; statistics come from days up to the training cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators import encode as E
from aquaspark.plans import ingest
from aquaspark.plans.common import WEATHER_DAILY_CTE, with_ctes
from aquaspark.sources.weather import DRIVERS

TRAINING_END = dt.date(2024, 8, 31)


def _split(spark, root) -> tuple[DataFrame, DataFrame]:
    w = ingest.observed_weather_daily(spark, root)
    return w, w.where(F.col("date") <= F.lit(TRAINING_END))


def impute_with_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Training-mean imputation of the weather drivers with a was-missing flag per value."""
    w, train = _split(spark, root)
    out = E.impute_with_indicator(w, train, DRIVERS)
    return out.select("date", *[x for c in DRIVERS for x in (f"{c}_filled", f"{c}_missing")])


IMPUTE_WITH_INDICATOR_SQL = with_ctes(WEATHER_DAILY_CTE, body="select date, " + ", ".join(
    f"coalesce({c}, (select avg({c}) from weather_daily where date <= date '2024-08-31')) as {c}_filled, {c} is null as {c}_missing"
    for c in DRIVERS) + " from weather_daily")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Weather drivers scaled with training mean and population standard deviation."""
    w, train = _split(spark, root)
    return E.standardize(w, train, DRIVERS).select("date", *[f"{c}_z" for c in DRIVERS])


STANDARDIZE_SQL = with_ctes(WEATHER_DAILY_CTE, "s as (select " + ", ".join(
    f"avg({c}) as m_{c}, stddev_pop({c}) as s_{c}" for c in DRIVERS) + " from weather_daily where date <= date '2024-08-31')",
    body="select date, " + ", ".join(f"case when s_{c} > 0 then ({c} - m_{c}) / s_{c} end as {c}_z" for c in DRIVERS)
    + " from weather_daily, s")


def quantile_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Quantile-transform the drivers that have extreme training values; the others pass unchanged."""
    w, train = _split(spark, root)
    extreme = E.extreme_columns(train, DRIVERS)
    out = E.quantile_transform(w, train, extreme) if extreme else w
    return out.select("date", *DRIVERS, *[F.lit(c in extreme).alias(f"{c}_transformed") for c in DRIVERS])


def project_pca(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Standardized drivers projected on the leading principal components of the training days."""
    z = standardize(spark, root)
    zcols = [f"{c}_z" for c in DRIVERS]
    complete = z.dropna(subset=zcols)
    comps = E.pca_loadings(complete.where(F.col("date") <= F.lit(TRAINING_END)), zcols, k)
    return E.project(complete, zcols, comps).select("date", *[f"pc{j + 1}" for j in range(k)])
