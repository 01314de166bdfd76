"""Model inputs: shared weather features per series, and their fan-out to zones.

``weather_features`` follows the order the features are defined in: antecedent rain sums on the
raw recharge driver, the series-mean fill, season, back-filled lags, the annual cycle, the two
recurrences and their lags, calendar parts and the holiday flag. Every window is keyed by the
series key, so the whole chain shares one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.functions.calendar import calendar_columns, with_holidays
from aquaspark.functions.response import rain_response, temperature_response
from aquaspark.operators import series as S

DRIVERS = ["aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain"]
RAIN_SUM_DAYS = range(2, 8)
LAGGED = {"aquifer": "rainlag", "pe": "pelag", "tmax": "tmaxlag", "sun": "sunlag"}

# The 36 model inputs in their documented order (zone-specific ones last).
SHARED_FEATURES = [
    "doy", "aquifer", "pe", "month", "mday", "is_holiday", "wday", "api", "lagapi", "tmax", "tmaxlag1", "sun",
    "sunlag1", "wvrain", "kerburnrain", "rain_l7", "rain_l6", "rain_l5", "rain_l4", "rain_l3", "rain_l2",
    "season", "rainlag1", "rainlag2", "rainlag3", "pelag1", "pelag2", "pelag3", "ancyc", "storage", "storagelag1",
]
ZONE_FEATURES = ["ftemp", "fprecp", "cm", "stat", "restriction_level"]
MODEL_FEATURES = SHARED_FEATURES + ZONE_FEATURES


def rain_sums(daily: DataFrame, keys: Sequence[str], col: str = "aquifer") -> DataFrame:
    """``rain_l2..rain_l7`` from the raw driver; undefined values take the series mean of the defined ones."""
    return S.antecedent_sums(daily, keys, col, RAIN_SUM_DAYS, prefix="rain_l")


def driver_lags(filled: DataFrame, keys: Sequence[str], lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    return filled.withColumns({
        f"{name}{k}": S.lag_backfill(F.col(src), keys, k) for src, name in LAGGED.items() for k in lags
    })


def recurrences(filled: DataFrame, keys: Sequence[str], col: str = "aquifer") -> DataFrame:
    """API (alpha 0.8) and linear-reservoir storage (k 0.2) with their one-row lags."""
    out = S.antecedent_precipitation_index(filled, keys, col, "api")
    out = S.linear_reservoir(out, keys, col, "storage")
    return out.withColumns({
        "lagapi": S.lag_backfill(F.col("api"), keys, 1),
        "storagelag1": S.lag_backfill(F.col("storage"), keys, 1),
    })


def weather_features(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 31 shared features of every series; ``daily`` has ``date``, ``day_of_year`` and the drivers."""
    out = rain_sums(daily, keys)
    out = S.fill_series_mean(out, keys, [*DRIVERS, *[f"rain_l{n}" for n in RAIN_SUM_DAYS]])
    out = driver_lags(out, keys)
    out = recurrences(out, keys)
    return with_holidays(out.withColumns(calendar_columns("date", "day_of_year")))


def rain3_mean(x, keys: Sequence[str]):
    """Mean of the current and two previous rows; 0 on the first two rows of a series."""
    w = S.series_window(keys)
    return F.when(F.row_number().over(w) <= 2, F.lit(0.0)).otherwise(F.avg(x).over(w.rowsBetween(-2, 0)))


def response_inputs(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series-mean filled temperature and the 3-day mean rain used by the zone response curves."""
    filled = S.fill_series_mean(daily.select(*keys, "date", "tmax", "kerburnrain"), keys, ["tmax", "kerburnrain"])
    return filled.withColumn("rain3", rain3_mean(F.col("kerburnrain"), keys)).select(*keys, "date", F.col("tmax").alias("t"), "rain3")


def zone_responses(fanned: DataFrame, coefficients: DataFrame, factors: DataFrame) -> DataFrame:
    """Apply each zone's temperature and rain response, and attach its monthly factor."""
    joined = fanned.join(coefficients, "zone").withColumn("month", F.month("date").cast("int"))
    joined = joined.join(factors, ["zone", "month"], "left")
    return joined.withColumns({
        "ftemp": temperature_response(F.col("t"), F.col("c1"), F.col("c2"), F.col("c3"), F.col("c4")),
        "fprecp": rain_response(F.col("rain3"), F.col("cp1"), F.col("cp2")),
    })


def zone_response_features(daily: DataFrame, keys: Sequence[str], baseline: DataFrame, coefficients: DataFrame,
                           factors: DataFrame) -> DataFrame:
    """One row per (keys, zone, date): ftemp, fprecp, cm and the zone's baseline ``stat``.

    The fan-out to zones comes from the baseline table, which holds one row per zone and day
    (an unpivot of the per-zone columns), so it is an equi-join on the day, not a product.
    """
    inputs = response_inputs(daily, keys)
    fanned = baseline.join(inputs, [*keys, "date"])
    return zone_responses(fanned, coefficients, factors).select(*keys, "zone", "date", "ftemp", "fprecp", "cm", "stat")


def attach_observations(zone_days: DataFrame, demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join each zone's demand on (zone, date) and the shared restriction level on date (0 when absent)."""
    out = zone_days.join(demand, ["zone", "date"], "left").join(calendar.withColumnRenamed("level", "restriction_level"), "date", "left")
    return out.withColumn("restriction_level", F.coalesce(F.col("restriction_level"), F.lit(0)).cast("int"))


def target_lags(panel: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Fourteen lag features, each shifted then forward- and back-filled within the zone series."""
    spec = {"targetlag": ("demand", (1, 2, 3)), "lag{k}api": ("api", (2, 4)), "tmaxlag": ("tmax", (2, 3)),
            "sunlag": ("sun", (2, 3)), "storagelag": ("storage", (2, 4)), "statlag": ("stat", (1, 2, 3))}
    cols = {}
    for name, (src, lags) in spec.items():
        for k in lags:
            out = name.format(k=k) if "{k}" in name else f"{name}{k}"
            cols[out] = S.lag_then_fill(F.col(src), list(keys), k)
    return panel.withColumns(cols)


TARGET_LAG_COLUMNS = ["targetlag1", "targetlag2", "targetlag3", "lag2api", "lag4api", "tmaxlag2", "tmaxlag3",
                      "sunlag2", "sunlag3", "storagelag2", "storagelag4", "statlag1", "statlag2", "statlag3"]


def null_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(variable, missing_share) in one aggregate pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_n"], list(cols), "variable", "_nulls")
    return long.select("variable", (F.col("_nulls") / F.col("_n")).alias("missing_share"))


def complete_months(df: DataFrame, keys: Sequence[str], min_days: int = 28, date: str = "date") -> DataFrame:
    """Rows of the (keys, year, month) groups that have at least ``min_days`` rows."""
    w = Window.partitionBy(*keys, F.year(date), F.month(date))
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_days).drop("_n")


def unrestricted_days(df: DataFrame, calendar: DataFrame, max_level: int = 1) -> DataFrame:
    """Rows whose date has a calendar level of at most ``max_level``; days with no record are dropped."""
    return df.join(calendar.where(F.col("level") <= max_level).select("date"), "date", "left_semi")


def monthly_factors_from(df: DataFrame, keys: Sequence[str], value: str = "demand") -> DataFrame:
    """Mean of the calendar month divided by the mean of all rows, per key."""
    monthly = df.groupBy(*keys, F.month("date").cast("int").alias("month")).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    w = Window.partitionBy(*keys)
    overall = F.sum("_s").over(w) / F.sum("_c").over(w)
    return monthly.select(*keys, "month", F.try_divide(F.try_divide(F.col("_s"), F.col("_c")), overall).alias("cm"))
