"""The day-by-day forecast against the same forecast over whole series, with restarts and repeated files."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from aquaspark.streaming import daily_forecast as daily

DAYS = "series string, date date, tmax double, sun double, pe double, aquifer double"


def test_stream_equals_batch_after_restart_and_repeated_file(spark, tmp_path):
    rng, start = np.random.default_rng(2), dt.date(2020, 1, 1)
    rows = [(s, start + dt.timedelta(i), *[None if rng.random() < 0.1 else float(v) for v in rng.normal(10, 3, 4)]) for s in ("a", "b") for i in range(120)]
    every = spark.createDataFrame(rows, DAYS)
    batch = daily.daily_features(every)
    demand = [(z, r[1], float(rng.normal(200, 9))) for z in ("one", "two") for r in rows[:120]]
    models = daily.fit_models(batch.where("series = 'a'"), spark.createDataFrame(demand, "zone string, date date, demand double"))
    expected = {(r.series, r.zone, r.date): r.prediction for r in daily.forecast(batch, models).collect()}

    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    os.mkdir(landing)
    for arrivals in ([(0, 90)], [(80, 100), (0, 90)], [(100, 101), (101, 120), (100, 101)]):
        for first, end in arrivals:
            every.where(every.date.between(start + dt.timedelta(first), start + dt.timedelta(end - 1))).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(DAYS).option("maxFilesPerTrigger", 1).parquet(landing)
        daily.start_daily_forecast(stream, models, output, checkpoint).awaitTermination()
    found = spark.read.parquet(output).collect()
    assert len(found) == len(expected) == 480
    assert all(np.isclose(r.prediction, expected[r.series, r.zone, r.date]) for r in found)
