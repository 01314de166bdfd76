"""Observed demand, the restriction calendar and earlier forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.functions.dates import parse_day_first, parse_iso, parse_mixed_date
from aquaspark.operators.series import nan_to_null
from aquaspark.sources.zones import unpivot_zone_columns


def observed_demand_long(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """(zone, date, demand) for every non-NULL, non-NaN cell of the wide demand table."""
    zone_cols = [c for c in demand.columns if c != "date_text"]
    wide = demand.select(parse_iso("date_text").alias("date"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in zone_cols])
    long = unpivot_zone_columns(wide.where(F.col("date").isNotNull()), ["date"], zone_cols, "demand", zones)
    return long.where(F.col("demand").isNotNull()).select("zone", "date", "demand")


def restriction_calendar(levels: DataFrame) -> DataFrame:
    """Dated ordinal restriction levels shared by all zones."""
    return levels.select(parse_day_first("date_text").alias("date"), F.col("restriction_level").cast("int").alias("level")) \
        .where(F.col("date").isNotNull())


def prior_forecasts(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Earlier prediction files as long rows: period, zone, parsed date; nothing de-duplicated."""
    parts = F.split(F.col("source_file"), "/")
    stem = F.regexp_replace(F.element_at(parts, -1), r"\.csv$", "")
    rows = forecasts.select(
        F.element_at(parts, 1).alias("period"),
        stem.alias("plain"),
        parse_mixed_date("date_text").alias("date"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("restriction_level").cast("int").alias("restriction_level"),
    )
    return rows.join(zones.select("zone", "plain"), "plain", "left").select(
        "period", "zone", "date", "prediction", "restriction_level")
