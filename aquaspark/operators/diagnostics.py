"""Time-series diagnostics per series: autocorrelation, partial autocorrelation, KPSS and ADF.

The heavy part, sums of lagged products ``g_k = sum_t e_t e_(t-k)`` of the demeaned series, is one
window pass per series with constant-offset lags, aggregated per key. Only the per-series
recursions (Durbin-Levinson, the ADF lag search) run in Python, on one small row or one
bounded daily series per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from aquaspark.operators.series import series_window

KPSS_CRITICAL = [0.347, 0.463, 0.574, 0.739]
KPSS_PVALUES = [0.10, 0.05, 0.025, 0.01]


def deviation(value: str, keys: Sequence[str]):
    """Distance from the series mean; exactly 0 throughout a constant series, whatever its mean rounds to."""
    series = Window.partitionBy(*keys)
    return F.when(F.min(value).over(series) == F.max(value).over(series), 0.0).otherwise(F.col(value) - F.avg(value).over(series))


def autocovariances(df: DataFrame, keys: Sequence[str], value: str, max_lag: int, order: str = "date",
                    with_cumsum: bool = False) -> DataFrame:
    """Per key: ``n``, ``g`` = array of g_0..g_max_lag (NULL where k >= n), optionally sum of squared partial sums."""
    present = df.where(F.col(value).isNotNull())
    e = deviation(value, keys)
    staged = present.withColumn("_e", e)
    w = series_window(keys, order)
    prods = {f"_p{k}": F.col("_e") * F.lag("_e", k).over(w) for k in range(max_lag + 1)}
    if with_cumsum:
        prods["_cs"] = F.sum("_e").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumns(prods)
    aggs = [F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f"_p{k}") for k in range(max_lag + 1)]).alias("g")]
    if with_cumsum:
        aggs.append(F.sum(F.col("_cs") * F.col("_cs")).alias("cumsum_sq"))
    return staged.groupBy(*keys).agg(*aggs)


def acf_rows(acov: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """(keys, lag, acf) for lags 0..max_lag with lag < n; NULL acf for a constant series."""
    g0 = F.element_at("g", 1)
    rows = acov.select(*keys, "n", g0.alias("_g0"), F.posexplode("g").alias("lag", "_gk"))
    rows = rows.where((F.col("lag") < F.col("n")) & (F.col("lag") <= max_lag))
    return rows.select(*keys, F.col("lag").cast("int"), F.when(F.col("_g0") != 0, F.col("_gk") / F.col("_g0")).alias("acf"))


def durbin_levinson(c: np.ndarray, nlags: int) -> np.ndarray:
    """PACF at lags 1..nlags from autocovariances c_0..c_nlags."""
    pacf = np.full(nlags, np.nan)
    phi = np.zeros(nlags + 1)
    v = c[0]
    for k in range(1, nlags + 1):
        acc = c[k] - np.dot(phi[1:k], c[k - 1:0:-1])
        if v == 0:
            break
        a = acc / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[k - 1:0:-1]
        phi = new
        v = v * (1 - a * a)
        pacf[k - 1] = a
    return pacf


@pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf_udf(g: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for gv, nv in zip(g, n):
        gv = np.asarray([np.nan if x is None else x for x in gv], dtype=float)
        nlags = len(gv) - 1
        if nv <= nlags or not np.isfinite(gv[0]) or gv[0] == 0:
            out.append(None)
            continue
        c = gv / (nv - np.arange(len(gv)))
        out.append([None if not np.isfinite(x) else float(x) for x in durbin_levinson(c, nlags)])
    return pd.Series(out)


def pacf_rows(acov: DataFrame, keys: Sequence[str], nlags: int, short_series: bool = False) -> DataFrame:
    """(keys, lag, pacf) for lags 1..nlags of series longer than nlags (Yule-Walker, adjusted autocovariances).

    With ``short_series``, each series gets lags up to half its length, and at most nlags.
    """
    lags = F.least(F.lit(nlags), F.floor(F.col("n") / 2)).cast("int") if short_series else F.lit(nlags)
    trimmed = acov.withColumn("_lags", lags).where((F.col("n") > F.col("_lags")) & (F.col("_lags") > 0)).select(
        *keys, "n", "_lags", F.slice("g", F.lit(1), F.col("_lags") + 1).alias("g"))
    with_p = trimmed.withColumn("_pacf", _pacf_udf("g", "n"))
    exploded = with_p.select(*keys, F.posexplode(F.coalesce("_pacf", F.array_repeat(F.lit(None).cast("double"), F.col("_lags")))).alias("_i", "pacf"))
    return exploded.select(*keys, (F.col("_i") + 1).cast("int").alias("lag"), "pacf")


def significant_lag_counts(acf: DataFrame, keys: Sequence[str], n_col: str = "n_orig", max_lag: int = 10) -> DataFrame:
    """Lags 1..max_lag with |acf| > 1.96 / sqrt(n); 0 when fewer than max_lag lags exist."""
    band = F.lit(1.96) / F.sqrt(F.col(n_col))
    agg = acf.groupBy(*keys, n_col).agg(
        F.count_if(F.col("lag").between(1, max_lag)).alias("_have"),
        F.count_if(F.col("lag").between(1, max_lag) & (F.abs("acf") > band)).alias("_sig"))
    sig = F.when(F.col("_have") >= max_lag, F.col("_sig")).otherwise(0).cast("int")
    return agg.select(*keys, sig.alias("sig_lags"), (sig >= 7).alias("persistent"))


def kpss(df: DataFrame, keys: Sequence[str], value: str, order: str = "date") -> DataFrame:
    """KPSS level-stationarity statistic, automatic bandwidth and interpolated p-value per series.

    The bandwidth needs only the first ``m = floor(n^(2/9))`` autocovariances (constant-offset lags).
    The Bartlett-weighted long-run variance for a bandwidth L of any size uses the exact identity
    ``sum_{|k|<=L} (1 - |k|/(L+1)) g_k = 1/(L+1) * sum_j (S_j - S_(j-L-1))^2`` over the zero-padded
    partial sums S, evaluated with one equi-join of each row to the row L+1 earlier, so the cost
    stays linear in the series length whatever L is.
    """
    present = df.where(F.col(value).isNotNull())
    max_n = present.groupBy(*keys).count().select(F.max("count")).first()[0] or 1
    m_max = max(1, int(math.floor(max_n ** (2.0 / 9.0))))
    w = series_window(keys, order)
    staged = present.withColumn("_e", deviation(value, keys)).withColumns({
        "_rn": F.row_number().over(w),
        "_s": F.sum("_e").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        **{f"_p{k}": F.col("_e") * F.lag("_e", k).over(w) for k in range(m_max + 1)},
    })
    agg = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f"_p{k}") for k in range(m_max + 1)]).alias("g"),
        F.sum(F.col("_s") * F.col("_s")).alias("cumsum_sq"), F.max_by("_s", "_rn").alias("s_n"))
    m = F.floor(F.pow(F.col("n").cast("double"), F.lit(2.0 / 9.0))).cast("int")
    ks = F.sequence(F.lit(1), F.greatest(m, F.lit(1)))
    gk = lambda k: F.coalesce(F.element_at("g", k + 1), F.lit(0.0))
    s0 = F.element_at("g", 1) + 2 * F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.when(k <= m, gk(k)).otherwise(0.0))
    s1 = 2 * F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.when(k <= m, k * gk(k)).otherwise(0.0))
    lags = F.least(F.col("n") - 1, F.floor(F.lit(1.1447) * F.pow(F.pow(F.try_divide(s1, s0), 2) * F.col("n"), F.lit(1.0 / 3.0))))
    bw = agg.withColumn("lags", lags.cast("int"))
    rows = staged.select(*keys, "_rn", "_s").join(bw.select(*keys, "n", "lags", "s_n"), list(keys))
    earlier = staged.select(*keys, F.col("_rn").alias("_t"), F.col("_s").alias("_s_prev"))
    rows = rows.withColumn("_t", F.col("_rn") - F.col("lags") - 1).join(earlier, [*keys, "_t"], "left")
    window_sq = (F.col("_s") - F.coalesce(F.col("_s_prev"), F.lit(0.0))) ** 2
    tail_sq = F.when(F.col("_rn").between(F.col("n") - F.col("lags"), F.col("n") - 1), (F.col("s_n") - F.col("_s")) ** 2).otherwise(0.0)
    lrv = rows.groupBy(*keys).agg(F.sum(window_sq + tail_sq).alias("_wsum"))
    out = bw.join(lrv, list(keys))
    L = F.col("lags")
    s2 = F.col("_wsum") / (L + 1) / F.col("n")
    stat = F.col("cumsum_sq") / (F.col("n") * F.col("n") * s2)
    ok = (F.element_at("g", 1) != 0) & L.isNotNull()
    res = out.select(*keys, "n", F.when(ok, stat).alias("stat"), F.when(ok, L).alias("lags"))
    return res.withColumn("p_value", kpss_pvalue(F.col("stat")))


def kpss_pvalue(stat):
    crit, pv = KPSS_CRITICAL, KPSS_PVALUES
    expr = F.when(stat.isNull(), None).when(stat <= crit[0], pv[0])
    for i in range(len(crit) - 1):
        frac = (stat - crit[i]) / (crit[i + 1] - crit[i])
        expr = expr.when(stat <= crit[i + 1], pv[i] + frac * (pv[i + 1] - pv[i]))
    return expr.otherwise(pv[-1])


def _norm_cdf(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def mackinnon_pvalue(tau: float) -> float:
    """Approximate p-value of the ADF statistic for a regression with a constant (MacKinnon 1994)."""
    if tau > 2.74:
        return 1.0
    if tau < -18.83:
        return 0.0
    if tau <= -1.61:
        z = 2.1659 + 1.4412 * tau + 0.038269 * tau ** 2
    else:
        z = 1.7339 + 0.93202 * tau - 0.12745 * tau ** 2 - 0.010368 * tau ** 3
    return _norm_cdf(z)


def _ols(y: np.ndarray, X: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr, int(rank)


def adf_statistic(x: np.ndarray) -> tuple[float, int, int]:
    """ADF tau with a constant; lag order by AIC over a common sample, then refit on all usable rows."""
    x = np.asarray(x, dtype=float)
    nobs_all = len(x)
    maxlag = int(math.ceil(12.0 * (nobs_all / 100.0) ** 0.25))
    maxlag = min(nobs_all // 2 - 2, maxlag)
    if maxlag < 0:
        raise ValueError("series too short")
    dx = np.diff(x)

    def design(p: int, lags_in_sample: int):
        nobs = len(dx) - lags_in_sample
        cols = [x[-nobs - 1:-1]] + [dx[lags_in_sample - j: len(dx) - j] for j in range(1, p + 1)]
        X = np.column_stack(cols + [np.ones(nobs)])
        return dx[-nobs:], X

    best, best_aic = 0, np.inf
    for p in range(maxlag + 1):
        y, X = design(p, maxlag)
        _, ssr, rank = _ols(y, X)
        nobs = len(y)
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) if ssr > 0 else np.inf
        aic = -2 * llf + 2 * rank
        if aic < best_aic:
            best, best_aic = p, aic
    y, X = design(best, best)
    beta, ssr, rank = _ols(y, X)
    nobs = len(y)
    sigma2 = ssr / (nobs - rank)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    tau = float(beta[0] / math.sqrt(cov[0, 0]))
    return tau, best, nobs


ADF_SCHEMA = "n long, adf_stat double, used_lag int, adf_pvalue double"


def adf_test(df: DataFrame, keys: Sequence[str], value: str, order: str = "date") -> DataFrame:
    """ADF statistic, chosen lag and p-value per series; one bounded daily series per task."""
    present = df.where(F.col(value).isNotNull()).select(*keys, order, F.col(value).alias("_x"))
    schema = ", ".join(f"{k} {present.schema[k].dataType.simpleString()}" for k in keys) + ", " + ADF_SCHEMA

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        head = {k: pdf[k].iloc[0] for k in keys}
        x = pdf["_x"].to_numpy(dtype=float)
        try:
            if np.ptp(x) == 0:
                raise ValueError("constant")
            tau, lag, _ = adf_statistic(x)
            res = {"n": len(x), "adf_stat": tau, "used_lag": lag, "adf_pvalue": mackinnon_pvalue(tau)}
        except (ValueError, np.linalg.LinAlgError, ZeroDivisionError):
            res = {"n": len(x), "adf_stat": None, "used_lag": None, "adf_pvalue": None}
        return pd.DataFrame([{**head, **res}])

    return present.groupBy(*keys).applyInPandas(run, schema)
