"""Weather extracts as a stream: keep the daily series (and a forecast) of the newest extract.

Each extract is a full-history export, so only the newest one matters. Every micro-batch finds
the newest extract it carries; when that extract is at least as new as the one recorded in a
one-row state table, the output is rebuilt from it and replaced, then the state is recorded.
The output is written before the state, so a replayed batch simply writes the same output again,
and an older extract arriving late changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aquaspark.plans import modelling
from aquaspark.sources import weather

DAILY_COLUMNS = ["extract_file", "date", "day_of_year", *weather.MEASURES]


def extract_stream(spark: SparkSession, landing: str, schema, fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Stream of raw extract rows from files landing in ``landing`` (each file holds whole extracts)."""
    return (spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_trigger)
            .option("header", True).load(landing))


def _recorded(spark: SparkSession, state: str):
    """(extract_file, extracted_at) last recorded in the state table, or None before the first write."""
    try:
        rows = spark.read.parquet(state).take(1)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return rows[0] if rows else None


def newest_in_batch(batch: DataFrame):
    """The (extract_file, extracted_at) with the greatest extracted_at in a batch; one small row."""
    rows = batch.groupBy("extract_file").agg(F.max("extracted_at").alias("extracted_at")) \
        .orderBy(F.col("extracted_at").desc(), F.col("extract_file").desc()).take(1)
    return rows[0] if rows else None


def newest_extract_daily(extract_rows: DataFrame) -> DataFrame:
    """The cleaned daily series of one extract with its file name."""
    return weather.daily_extract(extract_rows, keep_file=True).select(*DAILY_COLUMNS)


class NewestExtractWriter:
    """``foreachBatch`` body: rebuild and replace outputs when the batch carries a newer extract.

    ``builders`` maps an output folder to a function from the newest extract's raw rows to the
    DataFrame written there (the daily series, a forecast, ...).
    """

    def __init__(self, state: str, builders: dict[str, Callable[[DataFrame], DataFrame]]):
        self.state = state
        self.builders = builders

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = newest_in_batch(batch)
        if newest is None:
            return
        seen = _recorded(spark, self.state)
        if seen is not None and newest["extracted_at"] < seen["extracted_at"]:
            return
        rows = batch.where(F.col("extract_file") == newest["extract_file"])
        for path, build in self.builders.items():
            build(rows).write.mode("overwrite").parquet(path)
        spark.createDataFrame([(newest["extract_file"], newest["extracted_at"], batch_id)],
                              "extract_file string, extracted_at timestamp, batch_id long") \
            .coalesce(1).write.mode("overwrite").parquet(self.state)


def start_newest_extract(stream: DataFrame, output: str, state: str, checkpoint: str, available_now: bool = True,
                         extra_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> StreamingQuery:
    """Keep ``output`` equal to the daily series of the newest extract seen so far.

    ``extra_outputs`` adds further tables rebuilt from the same newest extract (for example the
    forecast of every zone). With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up each new file.
    """
    builders = {output: newest_extract_daily, **(extra_outputs or {})}
    writer = stream.writeStream.foreachBatch(NewestExtractWriter(state, builders)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def forecast_builder(models: DataFrame, zones: DataFrame, zone_order: list[str]):
    """Builder of the consolidated date-by-zone forecast from one extract's raw rows."""
    def build(extract_rows: DataFrame) -> DataFrame:
        daily = weather.observed_weather(extract_rows)
        zone_days = weather.observed_baseline_long(extract_rows, zones)
        return modelling.forecast_wide(modelling.forecast_from_daily(daily, zone_days, models), zone_order)
    return build
