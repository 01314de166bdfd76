"""Jobs whose exact rows are open (seeded, approximate or model-based) checked by their laws.

Each check compares with a brute-force computation over the same tables in DuckDB / NumPy.
"""

from __future__ import annotations

import math

import numpy as np

from aquaspark.plans import ingest, modelling, profile
from tests.compare import duckdb_frame


def _counts(spark_df, keys):
    return {tuple(r[k] for k in keys): r["n"] for r in spark_df.groupBy(*keys).count().withColumnRenamed("count", "n").collect()}


def test_split_stratified_sizes_and_repeatability(spark, tables):
    split = modelling.split_stratified(spark, tables)
    total = _counts(split, ["zone", "restriction_level"])
    train = _counts(split.where("split = 'train'"), ["zone", "restriction_level"])
    for key, m in total.items():
        assert train.get(key, 0) in (math.floor(0.7 * m), math.ceil(0.7 * m))
    assert set(split.select("split").distinct().toPandas()["split"]) <= {"train", "test"}
    again = modelling.split_stratified(spark, tables)
    assert split.exceptAll(again).count() == 0 and again.exceptAll(split).count() == 0
    rows = duckdb_frame(ingest.OBSERVED_DEMAND_LONG_SQL.replace("select * from demand_long", "select count(*) as n from demand_long where demand is not null"), tables)
    observed = modelling._observed_rows(spark, tables).count()
    assert split.count() == observed and observed <= int(rows["n"][0])


def test_folds_near_equal(spark, tables):
    folds = modelling.assign_folds(spark, tables).toPandas()
    train = modelling.split_stratified(spark, tables).where("split = 'train'").count()
    assert len(folds) == train
    assert set(folds["fold"]) <= {1, 2, 3, 4, 5}
    sizes = folds.groupby(["zone", "fold"]).size().unstack(fill_value=0)
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()


def test_recent_forecast_matches_numpy_least_squares(spark, tables):
    got = modelling.recent_forecast_linear(spark, tables).toPandas()
    weather = ingest.observed_weather_daily(spark, tables).toPandas()
    demand = ingest.observed_demand_long(spark, tables).toPandas()
    terms = modelling.FORECAST_TERMS
    train = demand.merge(weather, on="date").dropna(subset=["demand", *terms])
    train = train[train["date"] <= modelling.TRAINING_END]
    later = weather[weather["date"] > modelling.TRAINING_END].dropna(subset=terms)
    zones = ingest.observed_baseline_long(spark, tables).select("zone").distinct().toPandas()["zone"]
    expected = []
    for zone in zones:
        rows = train[train["zone"] == zone]
        if rows.empty:
            continue
        x = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy()])
        beta = np.linalg.lstsq(x, rows["demand"].to_numpy(), rcond=None)[0]
        pred = beta[0] + later[terms].to_numpy() @ beta[1:]
        expected += list(zip([zone] * len(later), later["date"], pred))
    assert len(got) == len(expected)
    want = {(z, d): p for z, d, p in expected}
    for r in got.itertuples():
        assert abs(r.prediction - want[(r.zone, r.date)]) <= 1e-6 * max(1.0, abs(r.prediction))


def test_cardinality_approx_error_bound(spark, tables):
    got = profile.cardinality_approx(spark, tables).toPandas()
    exact = duckdb_frame("""
        with f as (select source_file, string_split(regexp_replace(line, '\\r$', ''), ',') as f from scenario_lines where line_no > 50),
             p as (select source_file, unnest(range(1, len(f) + 1)) as position, f from f)
        select source_file, position::int as position, count(distinct nullif(trim(f[position]), '')) as n from p group by all""", tables)
    merged = got.merge(exact, on=["source_file", "position"], how="outer")
    assert merged["approx_distinct"].notna().all() and merged["n"].notna().all()
    for r in merged.itertuples():
        if r.n < 100:
            assert r.approx_distinct == r.n
        else:
            assert abs(r.approx_distinct - r.n) <= 0.05 * r.n


def test_scenario_quantiles_rank_error(spark, tables):
    got = profile.scenario_quantiles_approx(spark, tables).toPandas()
    days = ingest.scenario_days(spark, tables).where("tmax is not null").select("scenario", "tmax").toPandas()
    for r in got.itertuples():
        values = np.sort(days.loc[days["scenario"] == r.scenario, "tmax"].to_numpy())
        n = len(values)
        target = math.ceil(r.q * n)
        lo, hi = np.searchsorted(values, r.value, "left") + 1, np.searchsorted(values, r.value, "right")
        assert r.value in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert len(got) == 9 * days["scenario"].nunique()


def test_prediction_power_bounds_and_brute_force(spark, tables):
    got = modelling.prediction_power(spark, tables).toPandas()
    assert got["prediction_power"].between(0, 1).all()
    assert not got.duplicated(["zone", "feature"]).any()
    # Brute force for one zone and feature: same split and bin edges, bin means and power in NumPy.
    panel = modelling._history_panel(spark, tables).withColumn("_stratum", modelling.F.coalesce("restriction_level", modelling.F.lit(0)))
    rows = modelling.stratified_split(panel, ["zone"], "_stratum", 0.8, modelling.SEED).select("zone", "demand", "split", "doy").toPandas()
    zone = sorted(rows["zone"].unique())[0]
    z = rows[(rows["zone"] == zone) & rows["doy"].notna()]
    train, test = z[z["split"] == "train"], z[z["split"] == "test"]
    probs = [q / 20 for q in range(1, 20)]
    cut = spark.createDataFrame(train[["doy"]].astype(float)).agg(modelling.F.percentile_approx("doy", probs, 10000)).first()[0]
    edges = np.unique(cut)
    bin_of = lambda x: np.searchsorted(edges, x, "left")
    means = train.groupby(bin_of(train["doy"].to_numpy(dtype=float)))["demand"].mean()
    pred = np.array([means.get(b, train["demand"].mean()) for b in bin_of(test["doy"].to_numpy(dtype=float))])
    y = test["demand"].to_numpy()
    want = max(0.0, 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    have = got[(got["zone"] == zone) & (got["feature"] == "doy")]["prediction_power"].iloc[0]
    # The quantile edges are approximate (a mergeable sketch), so bins may shift by one value.
    assert abs(have - want) < 5e-3


def test_saved_models_predict_identically(spark, tables):
    out = modelling.save_load_models(spark, tables).toPandas()
    assert len(out) > 0 and out["identical"].all()


def test_saved_models_hold_their_errors_on_the_unseen_fold(spark):
    rows = spark.createDataFrame([("a", 1, 1.0, 3.0), ("a", 1, 2.0, 7.0), ("a", 2, 5.0, 9.0), ("a", 2, None, 9.0)], "zone string, fold int, x double, demand double")
    models = spark.createDataFrame([("a", 1, 1.0, [2.0]), ("a", 2, 0.0, [2.0]), ("a", 3, 0.0, [2.0])], "zone string, fold int, intercept double, coef array<double>")
    found = {r.fold: (r.rmse, r.mae, r.r2) for r in modelling.with_metrics(models, rows, ["x"]).collect()}
    assert np.allclose(found[1], (2**0.5, 1.0, 0.5)) and found[2] == (1.0, 1.0, None) and found[3] == (None, None, None)
