"""Loading of delivered files: typed tables, rejected lines with their reason, and what arrived in each file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.session import run_folder, written
from aquaspark.sources import files, scenarios, weather


def load_files(spark: SparkSession, weather_files: str, scenario_files: str, schema: T.StructType) -> tuple[DataFrame, str]:
    """A row per file and the new folder with the tables ``weather``, ``scenario_days`` and ``rejects``.

    The report has (kind, file, n_lines, n_loaded, n_rejected, first_date, last_date); repeated lines
    count each time. ``schema`` is that of the weather files. Loading the same files again gives the same tables.
    """
    out = run_folder(spark, "deliveries")
    days = files.read_daily_csv(spark, weather_files, schema)
    lines = files.read_scenario_lines(spark, scenario_files)
    data = scenarios.classify_data_lines(lines, values=False)
    # extracts carry every line under its file's name
    typed = weather.parse_extract_rows(days.where("reason is null").withColumnRenamed("file", "extract_file").drop("line", "reason"))
    typed.write.parquet(os.path.join(out, "weather"))
    scenarios.scenario_days(lines).write.parquet(os.path.join(out, "scenario_days"))
    # every line is checked once: what became of it is kept, with its text only where it was rejected
    loaded = F.col("reason").isNull()
    checked = written(
        days.select(F.lit("weather").alias("kind"), "file", F.when(~loaded, F.coalesce("line", "date_text")).alias("line"), "reason",
                    files.parse_mixed_date("date_text").alias("date")).unionByName(
            data.select(F.lit("scenario").alias("kind"), F.col("source_file").alias("file"), F.when(~loaded, F.col("line")).alias("line"),
                        "reason", "date")), "checked-lines")
    checked.where(~loaded).drop("date").write.parquet(os.path.join(out, "rejects"))
    counts = checked.groupBy("kind", "file").agg(
        F.count("*").alias("n_lines"), F.count_if(loaded).alias("n_loaded"), F.count_if(~loaded).alias("n_rejected"),
        F.min(F.when(loaded, F.col("date"))).alias("first_date"), F.max(F.when(loaded, F.col("date"))).alias("last_date"))
    every = files.delivered(spark, weather_files).withColumn("kind", F.lit("weather")).unionByName(
        files.delivered(spark, scenario_files).withColumn("kind", F.lit("scenario")))
    report = every.join(counts, ["kind", "file"], "left").fillna(0, ["n_lines", "n_loaded", "n_rejected"])
    return report.select("kind", "file", "n_lines", "n_loaded", "n_rejected", "first_date", "last_date"), out
