"""Aggregations and reshapes that produce report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_PRIORITY = {"historical": 1, "training": 2, "recent": 3}


def consolidated_long(prior: DataFrame) -> DataFrame:
    """One prediction per (zone, date) from stitched prediction periods.

    Where periods overlap, the later period wins (recent over training over historical);
    repeated dates inside the winning period are averaged. One aggregate, no second shuffle.
    """
    rows = prior.where(F.col("zone").isNotNull() & F.col("date").isNotNull() & F.col("prediction").isNotNull())
    prio = F.coalesce(*[F.when(F.col("period") == p, F.lit(k)) for p, k in PERIOD_PRIORITY.items()], F.lit(0))
    rows = rows.withColumn("_p", prio)
    levels = sorted(set(PERIOD_PRIORITY.values()) | {0})
    aggs = []
    for k in levels:
        aggs += [F.sum(F.when(F.col("_p") == k, F.col("prediction"))).alias(f"_s{k}"),
                 F.count(F.when(F.col("_p") == k, F.col("prediction"))).alias(f"_c{k}")]
    grouped = rows.groupBy("zone", "date").agg(*aggs)
    pick = None
    for k in reversed(levels):
        cond = F.col(f"_c{k}") > 0
        val = F.col(f"_s{k}") / F.col(f"_c{k}")
        pick = F.when(cond, val) if pick is None else pick.when(cond, val)
    return grouped.select("zone", "date", pick.alias("prediction"))


def widen(long: DataFrame, index: Sequence[str], pivot: str, values: Sequence[str], value: str) -> DataFrame:
    """Full outer alignment on ``index`` with one column per pivot value, in the given order."""
    return long.groupBy(*index).pivot(pivot, list(values)).agg(F.first(value))


def regression_metrics(df: DataFrame, keys: Sequence[str], y: str, pred: str) -> DataFrame:
    """n, MSE, RMSE, MAE and R2 = 1 - SSE/SST per key (R2 NULL when the observations are constant)."""
    err = F.col(y) - F.col(pred)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(y)).alias("_var"),
    )
    return agg.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_var") > 0, 1 - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"))


def least_squares_line(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """Slope and intercept of ``y = intercept + slope * x`` per key, with the range of ``x``."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.covar_pop(y, x).alias("_cov"), F.var_pop(x).alias("_var"),
        F.avg(y).alias("_my"), F.avg(x).alias("_mx"), F.min(x).alias(f"min_{x}"), F.max(x).alias(f"max_{x}"))
    ok = (F.col("_n") >= 2) & (F.col("_var") > 0)
    slope = F.when(ok, F.try_divide(F.col("_cov"), F.col("_var")))
    return agg.select(*keys, slope.alias("slope"), F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      f"min_{x}", f"max_{x}")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each key (ties broken by the given order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
