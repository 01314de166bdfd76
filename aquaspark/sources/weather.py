"""Observed weather extracts: newest extract, parsed dates, one row per day, units rescaled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.functions.dates import parse_mixed_date
from aquaspark.operators.series import nan_to_null

MEASURES = ["aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain", "soil_moisture"]
DRIVERS = ["aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain"]
META = ["extract_file", "extracted_at", "date_text", "day_of_year"]
# Raw units of the extract: recharge is 5 x mm and WV rain is 21 x mm.
UNIT_DIVISORS = {"aquifer": 5.0, "wvrain": 21.0}


def zone_columns(weather: DataFrame) -> list[str]:
    """Columns of a weather extract that hold per-zone baseline estimates."""
    return [c for c in weather.columns if c not in META and c not in MEASURES]


def newest_extract(weather: DataFrame) -> DataFrame:
    """Rows of the extract with the greatest ``extracted_at`` (a scalar subquery, not a driver round trip)."""
    newest = weather.select(F.max("extracted_at")).scalar()
    return weather.where(F.col("extracted_at") == newest)


def parse_extract_rows(weather: DataFrame) -> DataFrame:
    """Parsed date, NaN as NULL, rescaled units; unparsable dates dropped. Keeps the zone columns."""
    rescaled = {m: nan_to_null(F.col(m).cast("double")) / UNIT_DIVISORS[m] if m in UNIT_DIVISORS
                else nan_to_null(F.col(m).cast("double")) for m in MEASURES}
    zones = {z: nan_to_null(F.col(z).cast("double")) for z in zone_columns(weather)}
    return (
        weather.withColumn("date", parse_mixed_date("date_text"))
        .where(F.col("date").isNotNull())
        .withColumns({**rescaled, **zones})
        .withColumn("day_of_year", F.col("day_of_year").cast("int"))
    )


def one_row_per_date(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Collapse repeated rows to one per key; if rows of a key ever differ, the greatest row wins."""
    packed = F.max(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def daily_extract(weather: DataFrame, with_zones: bool = False, keep_file: bool = False) -> DataFrame:
    """The newest extract as one row per date, with measures rescaled and NaN as NULL."""
    parsed = parse_extract_rows(newest_extract(weather))
    cols = ["day_of_year", *MEASURES]
    if with_zones:
        cols += zone_columns(weather)
    if keep_file:
        cols = ["extract_file", *cols]
    return one_row_per_date(parsed, ["date"], cols)


def observed_weather(weather: DataFrame) -> DataFrame:
    return daily_extract(weather).select("date", "day_of_year", *MEASURES)


def observed_baseline_long(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's external baseline estimate per day of the newest extract, in long form."""
    zcols = zone_columns(weather)
    daily = daily_extract(weather, with_zones=True).select("date", *zcols)
    long = daily.unpivot(["date"], zcols, "table_column", "stat")
    return long.join(zones.select("zone", "table_column"), "table_column").select("zone", "date", "stat")
