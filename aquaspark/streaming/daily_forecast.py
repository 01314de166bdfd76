"""Forecasts day by day: each new weather day is scored from what the stream remembers of its series.

The state of a series is one small row: its last day, the last three days' inputs, the moisture index and the
reservoir storage. So a new day costs the same after ten years as after one, and no history is read again.
A day at or before the last one seen is passed over, so a file that arrives twice changes nothing;
revised history is the business of the whole-extract job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from aquaspark.models import linear
from aquaspark.operators import series

INPUTS = ("tmax", "sun", "pe", "aquifer")
LAGS = 3
DECAY, RESERVOIR = 0.8, 0.2
TERMS = [*INPUTS, *[f"{c}_lag{k}" for c in INPUTS for k in range(1, LAGS + 1)], "index", "storage"]

_FEATURES = "series string, date date, " + ", ".join(f"`{t}` double" for t in TERMS)
_STATE = "last date, recent array<double>, index double, storage double"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_features(days: DataFrame) -> DataFrame:
    """(series, date, TERMS) of whole series ``days(series, date, INPUTS)``.

    A missing input takes the previous day's value, at the start 0; lags before the start take the first day's value.
    """
    key = ["series"]
    rows = days.select("series", "date", *[F.coalesce(F.last(F.col(c), ignorenulls=True).over(series.up_to_current(key)), F.lit(0.0)).alias(c) for c in INPUTS])
    rows = rows.withColumns({f"{c}_lag{k}": series.lag_backfill(F.col(c), key, k) for c in INPUTS for k in range(1, LAGS + 1)})
    rows = series.antecedent_precipitation_index(rows, key, "aquifer", "index", DECAY)
    return series.linear_reservoir(rows, key, "aquifer", "storage", RESERVOIR).select("series", "date", *TERMS)


class DayByDay(StatefulProcessor):
    """The same features from one remembered row per series."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("series", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).drop_duplicates("date").sort_values("date")
        last, recent, index, storage = self.state.get() if self.state.exists() else (None, None, 0.0, 0.0)
        keep, width, out = math.exp(-RESERVOIR), len(INPUTS), []
        for date, *values in new[["date", *INPUTS]].itertuples(index=False):
            if last is not None and date <= last:
                continue
            before = recent[:width] if recent else [0.0] * width
            today = [float(v) if v is not None and v == v else b for v, b in zip(values, before)]
            if recent is None:
                recent = today * LAGS
            else:
                index = DECAY * index + today[-1]
                storage = keep * storage + (1 - keep) * today[-1] / RESERVOIR
            lags = [recent[k * width + c] for c in range(width) for k in range(LAGS)]
            out.append((key[0], date, *today, *lags, index, storage))
            last, recent = date, (today + list(recent))[: LAGS * width]
        if out:
            self.state.update((last, recent, index, storage))
            yield pd.DataFrame(out, columns=["series", "date", *TERMS])

    def close(self) -> None:
        pass


def fit_models(features: DataFrame, demand: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Least squares per zone of ``demand(zone, date, demand)`` on the features of its days."""
    return linear.fit_ols(demand.join(features, "date"), keys, TERMS, "demand", ridge=1e-6).where(F.col("coef").isNotNull())


def forecast(features: DataFrame, models: DataFrame) -> DataFrame:
    """(series, zone, date, prediction) for every day and zone; there is one small model row per zone."""
    packed = models.agg(F.collect_list(F.struct("zone", "intercept", "coef")).alias("models")).first()
    every = F.array(*[F.struct(F.lit(m["zone"]).alias("zone"), F.lit(m["intercept"]).alias("intercept"), F.array(*map(F.lit, m["coef"])).alias("coef"))
                      for m in packed["models"]])
    return features.withColumn("model", F.explode(every)).select(
        "series", "model.zone", "date", linear.linear_prediction(TERMS, "model.coef", "model.intercept").alias("prediction"))


def start_daily_forecast(days: DataFrame, models: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new day's forecasts to ``output``, from a stream ``days(series, date, INPUTS)`` that begins with the history."""
    days.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    features = days.select("series", "date", *[F.col(c).cast("double").alias(c) for c in INPUTS]).groupBy("series").transformWithStateInPandas(
        DayByDay(), _FEATURES, "Append", "None")
    writer = forecast(features, models).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()
