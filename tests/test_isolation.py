"""Isolation forest on small rows built here: a dense cloud with a few far-away rows."""

from __future__ import annotations

import numpy as np

from aquaspark.models import isolation
from aquaspark.plans import ingest, modelling


def test_far_rows_score_lowest(spark):
    rng = np.random.default_rng(7)
    cloud = rng.normal(0.0, 1.0, size=(2000, 3))
    far = np.array([[10.0, 10.0, 10.0], [-12.0, -12.0, -12.0], [9.0, -9.0, 9.0]])
    # a repeated row and a constant column, to make sure neither breaks the fit
    data = np.vstack([cloud, far, cloud[:1]])
    data = np.column_stack([data, np.ones(len(data))])
    rows = [(i, *map(float, r)) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, k double")
    feats = ["a", "b", "c", "k"]
    forest = isolation.fit(df, feats, "id", trees=100, sample_size=256)
    assert forest["tree"].nunique() == 100
    scored = df.withColumn("score", isolation.score_column(forest, feats, 256)).toPandas().sort_values("score")
    assert scored["score"].between(-0.5, 0.5).all()
    assert set(scored["id"].head(3)) == {2000, 2001, 2002}
    assert (scored.loc[scored["id"] >= 2000, "score"].head(3) < 0).all()
    assert (scored["score"] < 0).mean() < 0.5


def test_average_path_values():
    assert isolation.average_path(1) == 0.0
    assert isolation.average_path(2) == 1.0
    assert abs(isolation.average_path(256) - (2 * (np.log(255) + np.euler_gamma) - 2 * 255 / 256)) < 1e-12


def test_every_observed_day_is_scored(spark, tables):
    scored = modelling.anomalous_rows(spark, tables, trees=5)
    assert scored.where("score is not null").count() == ingest.observed_weather_daily(spark, tables).count()
