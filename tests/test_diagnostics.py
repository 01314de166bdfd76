"""Series diagnostics against direct NumPy computations of the same definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from aquaspark.operators import diagnostics as D
from aquaspark.plans import diagnostics, ingest


@pytest.fixture(scope="module")
def series(spark, tables):
    demand = ingest.observed_demand_long(spark, tables).where("demand is not null").toPandas().sort_values(["zone", "date"])
    out = {}
    for zone, g in demand.groupby("zone"):
        x = g["demand"].to_numpy(dtype=float)
        out[(zone, "orig")] = x
        out[(zone, "diff")] = np.diff(x)
    return out


def _g(x, k):
    e = x - x.mean()
    return float(np.dot(e[k:], e[:len(e) - k]))


def _pacf(x, nlags):
    c = np.array([_g(x, k) / (len(x) - k) for k in range(nlags + 1)])
    out = []
    for k in range(1, nlags + 1):
        r = np.array([[c[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(np.linalg.solve(r, c[1:k + 1])[-1])
    return out


def _kpss(x):
    n = len(x)
    g = [_g(x, k) for k in range(n)]
    m = math.floor(n ** (2 / 9))
    s0 = g[0] + 2 * sum(g[1:m + 1])
    s1 = 2 * sum(k * g[k] for k in range(1, m + 1))
    lags = min(n - 1, math.floor(1.1447 * ((s1 / s0) ** 2 * n) ** (1 / 3)))
    s2 = (g[0] + 2 * sum((1 - k / (lags + 1)) * g[k] for k in range(1, lags + 1))) / n
    e = x - x.mean()
    stat = float(np.sum(np.cumsum(e) ** 2) / (n * n * s2))
    crit, p = [0.347, 0.463, 0.574, 0.739], [0.10, 0.05, 0.025, 0.01]
    pv = float(np.clip(np.interp(stat, crit, p), 0.01, 0.10))
    return stat, lags, pv


def test_pacf_matches_yule_walker(spark, tables, series):
    got = diagnostics.pacf_by_series(spark, tables).toPandas()
    for (zone, transform), x in series.items():
        rows = got[(got["zone"] == zone) & (got["transform"] == transform)].sort_values("lag")
        want = _pacf(x, 30)
        assert list(rows["lag"]) == list(range(1, 31))
        assert np.allclose(rows["pacf"].to_numpy(), want, rtol=1e-6, atol=1e-9)


def test_kpss_matches_definition(spark, tables, series):
    got = diagnostics.kpss_test(spark, tables).toPandas()
    assert len(got) == len(series)
    for r in got.itertuples():
        stat, lags, pv = _kpss(series[(r.zone, r.transform)])
        assert r.lags == lags
        assert abs(r.stat - stat) <= 1e-6 * max(1.0, stat)
        assert abs(r.p_value - pv) <= 1e-9


def test_short_series_get_their_lags(spark, monkeypatch):
    start, draw = dt.date(2020, 1, 1), np.random.default_rng(1)
    values = np.cumsum(draw.normal(size=15))
    rows = [("s", "v", "orig", start + dt.timedelta(i), float(v)) for i, v in enumerate(values)]
    rows += [("s", "v", "diff", start + dt.timedelta(i + 1), float(v)) for i, v in enumerate(np.diff(values))]
    frame = spark.createDataFrame(rows, "series string, variable string, transform string, date date, x double")
    monkeypatch.setattr(diagnostics, "all_series", lambda *_: frame)
    found = diagnostics.lag_recommendations(spark, "").collect()
    assert [(r.series, r.variable) for r in found] == [("s", "v")]
    pacf = D.pacf_rows(D.autocovariances(frame, ["transform"], "x", 20), ["transform"], 20, short_series=True).groupBy("transform").count()
    assert {r["transform"]: r["count"] for r in pacf.collect()} == {"orig": 7, "diff": 7}
