"""Feature jobs on the observed daily weather and demand.

The observed weather is a single daily series (the newest extract), so its windows have no
partition key; everything downstream of the fan-out is keyed by zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.functions.calendar import calendar_columns, is_holiday
from aquaspark.operators import features as feat
from aquaspark.operators import series as S
from aquaspark.plans import ingest
from aquaspark.plans.common import (BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE,
                                    WEATHER_DAILY_CTE, ZONES_CTE, with_ctes)
from aquaspark.sources.tables import read_table

OBSERVED_KEYS: list[str] = []  # one series: the newest extract


def _weather(spark, root) -> DataFrame:
    return ingest.observed_weather_daily(spark, root)


def antecedent_rain_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sums of the recharge driver over the previous 1-6 days, with the series-mean fill."""
    out = feat.rain_sums(_weather(spark, root), OBSERVED_KEYS)
    return out.select("date", *[f"rain_l{n}" for n in feat.RAIN_SUM_DAYS])


def _rain_sum_sql(n: int) -> str:
    return (f"case when count(aquifer) over (order by date rows between {n - 1} preceding and current row) = {n} "
            f"then sum(aquifer) over (order by date rows between {n - 1} preceding and 1 preceding) end as r{n}")


ANTECEDENT_RAIN_SUMS_SQL = with_ctes(
    WEATHER_DAILY_CTE,
    "s as (select date, " + ", ".join(_rain_sum_sql(n) for n in range(2, 8)) + " from weather_daily)",
    body="select date, " + ", ".join(f"coalesce(r{n}, avg(r{n}) over ()) as rain_l{n}" for n in range(2, 8)) + " from s")


def _recurrence_sql(name: str, decay: str, gain: str, horizon: int = 400) -> str:
    """A fold over the last ``horizon`` rows: a different method from the job's blocked scan."""
    return (f"list_reduce(list(case when rn = 1 then 0.0 else a * {gain} end) over (order by date rows between "
            f"{horizon - 1} preceding and current row), lambda acc, v: acc * {decay} + v, 0.0) as {name}")


FILLED_RECHARGE_CTE = """filled as (
    select date, row_number() over (order by date) as rn, coalesce(aquifer, avg(aquifer) over ()) as a
    from weather_daily)"""
RECURRENCE_CTE = ("recurrences as (select date, " + _recurrence_sql("api", "0.8", "1.0") + ", "
                  + _recurrence_sql("storage", "exp(-0.2)", "(1 - exp(-0.2)) / 0.2") + " from filled)")


def antecedent_precip_index(spark: SparkSession, root: str) -> DataFrame:
    """API recurrence over the mean-filled recharge driver, and its one-day lag."""
    filled = S.fill_series_mean(_weather(spark, root), OBSERVED_KEYS, ["aquifer"])
    out = S.antecedent_precipitation_index(filled, OBSERVED_KEYS, "aquifer", "api")
    return out.select("date", "api", S.lag_backfill(F.col("api"), OBSERVED_KEYS, 1).alias("lag_api"))


ANTECEDENT_PRECIP_INDEX_SQL = with_ctes(WEATHER_DAILY_CTE, FILLED_RECHARGE_CTE, RECURRENCE_CTE, body="""
select date, api, coalesce(lag(api) over (order by date), first_value(api) over (order by date)) as lag_api from recurrences""")


def linear_reservoir_storage(spark: SparkSession, root: str) -> DataFrame:
    """Linear-reservoir storage over the mean-filled recharge driver, and its one-day lag."""
    filled = S.fill_series_mean(_weather(spark, root), OBSERVED_KEYS, ["aquifer"])
    out = S.linear_reservoir(filled, OBSERVED_KEYS, "aquifer", "storage")
    return out.select("date", "storage", S.lag_backfill(F.col("storage"), OBSERVED_KEYS, 1).alias("storage_lag1"))


LINEAR_RESERVOIR_STORAGE_SQL = with_ctes(WEATHER_DAILY_CTE, FILLED_RECHARGE_CTE, RECURRENCE_CTE, body="""
select date, storage, coalesce(lag(storage) over (order by date), first_value(storage) over (order by date)) as storage_lag1
from recurrences""")


def lagged_drivers(spark: SparkSession, root: str) -> DataFrame:
    """One- to three-day lags of rain, evaporation, temperature and sunshine, back-filled at the start."""
    filled = S.fill_series_mean(_weather(spark, root), OBSERVED_KEYS, list(feat.LAGGED))
    out = feat.driver_lags(filled, OBSERVED_KEYS)
    return out.select("date", *[f"{name}{k}" for name in feat.LAGGED.values() for k in (1, 2, 3)])


LAGGED_DRIVERS_SQL = with_ctes(
    WEATHER_DAILY_CTE,
    "f as (select date, " + ", ".join(f"coalesce({c}, avg({c}) over ()) as {c}" for c in feat.LAGGED) + " from weather_daily)",
    body="select date, " + ", ".join(
        f"coalesce(lag({c}, {k}) over (order by date), first_value({c}) over (order by date)) as {n}{k}"
        for c, n in feat.LAGGED.items() for k in (1, 2, 3)) + " from f")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month, days in the month, day of year, season and annual cycle per observed day."""
    cal = calendar_columns("date", "day_of_year")
    return _weather(spark, root).select("date", *[cal[c].alias(c) for c in ("wday", "month", "mday", "doy", "season", "ancyc")])


CALENDAR_FEATURES_SQL = with_ctes(WEATHER_DAILY_CTE, body="""
select date, (isodow(date) - 1)::int as wday, month(date)::int as month, day(last_day(date))::int as mday,
       dayofyear(date)::int as doy,
       (case when month(date) in (3, 4, 5) then 1 when month(date) in (6, 7, 8) then 2
             when month(date) in (9, 10, 11) then 3 else 4 end)::int as season,
       cos(2 * pi() * (day_of_year % 365) / 365) as ancyc
from weather_daily""")


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 on national or Wellington regional public holidays (actual and observed days), else 0."""
    return _weather(spark, root).select("date", is_holiday(F.col("date")).alias("is_holiday"))


def zone_response_features(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day: temperature and rain response, monthly factor and baseline estimate."""
    return feat.zone_response_features(
        _weather(spark, root), OBSERVED_KEYS, ingest.observed_baseline_long(spark, root),
        ingest.zone_coefficients_parsed(spark, root), ingest.monthly_factors_long(spark, root))


ZONE_RESPONSE_FEATURES_SQL = with_ctes(ZONES_CTE, WEATHER_DAILY_CTE, BASELINE_LONG_CTE, """resp as (
    select date, coalesce(tmax, avg(tmax) over ()) as t, coalesce(kerburnrain, avg(kerburnrain) over ()) as r from weather_daily)""",
    """resp3 as (select date, t, case when row_number() over (order by date) <= 2 then 0.0
        else avg(r) over (order by date rows between 2 preceding and current row) end as rain3 from resp)""",
    """coef as (select regexp_replace(coef_file, ' xpARA\\.csv$', '') as zone, x1 as c1, x2 as c2, x3 as c3, x4 as c4,
        x7 as cp1, x8 as cp2 from zone_coefficients)""",
    """mf as (select z.zone, u.month, u.cm from (unpivot monthly_factors on columns(* exclude (month))
        into name table_column value cm) u join zones z using (table_column))""",
    body="""
select b.zone, b.date, c.c1 + c.c2 * tanh((r.t - c.c3) / c.c4) as ftemp, 1 - c.cp1 * (1 - exp(-c.cp2 * r.rain3)) as fprecp,
       mf.cm, b.stat
from baseline_long b join resp3 r using (date) join coef c on c.zone = b.zone
left join mf on mf.zone = b.zone and mf.month = month(b.date)""")


def observed_target_join(spark: SparkSession, root: str) -> DataFrame:
    """Every zone and observed weather day with its demand (NULL when unobserved) and restriction level."""
    zone_days = ingest.observed_baseline_long(spark, root).select("zone", "date")
    return feat.attach_observations(zone_days, ingest.observed_demand_long(spark, root),
                                    ingest.restriction_calendar(spark, root)).select("zone", "date", "demand", "restriction_level")


OBSERVED_TARGET_JOIN_SQL = with_ctes(ZONES_CTE, BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE,
                                     body="select * from target_join")


def observed_panel(spark: SparkSession, root: str) -> DataFrame:
    """Zone-day panel: observations, baseline, shared weather features and zone responses."""
    weather = _weather(spark, root)
    shared = feat.weather_features(weather, OBSERVED_KEYS)
    baseline = ingest.observed_baseline_long(spark, root)
    responses = feat.zone_responses(
        baseline.join(feat.response_inputs(weather, OBSERVED_KEYS), "date"),
        ingest.zone_coefficients_parsed(spark, root), ingest.monthly_factors_long(spark, root),
    ).select("zone", "date", "ftemp", "fprecp", "cm", "stat")
    panel = feat.attach_observations(responses, ingest.observed_demand_long(spark, root), ingest.restriction_calendar(spark, root))
    return panel.join(shared, "date")


def target_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen lag features of demand, baseline, index, storage, temperature and sunshine per zone."""
    weather = _weather(spark, root)
    filled = S.fill_series_mean(weather, OBSERVED_KEYS, ["aquifer"])
    rec = S.linear_reservoir(S.antecedent_precipitation_index(filled, OBSERVED_KEYS, "aquifer", "api"), OBSERVED_KEYS, "aquifer", "storage")
    daily = rec.select("date", "api", "storage").join(weather.select("date", "tmax", "sun"), "date")
    panel = observed_target_join(spark, root).join(ingest.observed_baseline_long(spark, root), ["zone", "date"], "left").join(daily, "date", "left")
    return feat.target_lags(panel).select("zone", "date", *feat.TARGET_LAG_COLUMNS)


def _lag_fill_sql(src: str, k: int, out: str) -> str:
    lag = f"lag({src}, {k}) over (partition by zone order by date)"
    return f"{lag} as {out}"


_TARGET_LAG_SPEC = [("demand", "targetlag", (1, 2, 3)), ("api", "lag{k}api", (2, 4)), ("tmax", "tmaxlag", (2, 3)),
                    ("sun", "sunlag", (2, 3)), ("storage", "storagelag", (2, 4)), ("stat", "statlag", (1, 2, 3))]
_TARGET_LAG_OUT = [(src, (name.format(k=k) if "{k}" in name else f"{name}{k}"), k) for src, name, ks in _TARGET_LAG_SPEC for k in ks]

TARGET_LAG_FEATURES_SQL = with_ctes(
    ZONES_CTE, WEATHER_DAILY_CTE, BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE,
    FILLED_RECHARGE_CTE, RECURRENCE_CTE,
    """panel as (select t.zone, t.date, t.demand, b.stat, r.api, r.storage, w.tmax, w.sun
        from target_join t left join baseline_long b on b.zone = t.zone and b.date = t.date
        left join recurrences r on r.date = t.date left join weather_daily w on w.date = t.date)""",
    "lagged as (select zone, date, " + ", ".join(_lag_fill_sql(s, k, o) for s, o, k in _TARGET_LAG_OUT) + " from panel)",
    body="select zone, date, " + ", ".join(
        f"coalesce({o}, last_value({o} ignore nulls) over (partition by zone order by date rows between unbounded preceding and current row), "
        f"first_value({o} ignore nulls) over (partition by zone order by date rows between unbounded preceding and unbounded following)) as {o}"
        for _, o, _ in _TARGET_LAG_OUT) + " from lagged")


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Forward-then-backward fill of each zone's observed demand over the observed weather days."""
    tj = observed_target_join(spark, root)
    return tj.select("zone", "date", S.forward_back_fill(F.col("demand"), ["zone"]).alias("demand_filled"))


FILL_GAPS_SQL = with_ctes(ZONES_CTE, BASELINE_LONG_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, TARGET_JOIN_CTE, body="""
select zone, date, coalesce(demand,
    last_value(demand ignore nulls) over (partition by zone order by date rows between unbounded preceding and current row),
    first_value(demand ignore nulls) over (partition by zone order by date rows between unbounded preceding and unbounded following)) as demand_filled
from target_join""")


def first_differences(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-day differences of each zone's observed demand, missing days skipped."""
    return S.first_difference(ingest.observed_demand_long(spark, root), ["zone"], "demand").select("zone", "date", "diff")


FIRST_DIFFERENCES_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, body="""
select zone, date, demand - lag(demand) over (partition by zone order by date) as diff from demand_long
qualify lag(demand) over (partition by zone order by date) is not null""")


SPARSE_MEASURES = ["aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain", "soil_moisture"]


def sparse_column_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Share of missing days per weather measure, and whether it reaches the drop threshold."""
    shares = feat.null_shares(_weather(spark, root), SPARSE_MEASURES)
    return shares.withColumn("dropped", F.col("missing_share") >= threshold)


SPARSE_COLUMN_REPORT_SQL = with_ctes(WEATHER_DAILY_CTE, body=" union all ".join(
    f"select '{c}' as variable, avg(({c} is null)::int) as missing_share, avg(({c} is null)::int) >= 0.5 as dropped from weather_daily"
    for c in SPARSE_MEASURES))


def complete_months(spark: SparkSession, root: str) -> DataFrame:
    """Observed demand rows of zone-months with at least 28 observed days."""
    return feat.complete_months(ingest.observed_demand_long(spark, root), ["zone"]).select("zone", "date", "demand")


COMPLETE_MONTHS_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, body="""
select zone, date, demand from demand_long qualify count(*) over (partition by zone, year(date), month(date)) >= 28""")


def exclude_restricted_days(spark: SparkSession, root: str) -> DataFrame:
    """Observed demand on days with restriction level at most 1."""
    return feat.unrestricted_days(ingest.observed_demand_long(spark, root), ingest.restriction_calendar(spark, root)) \
        .select("zone", "date", "demand")


EXCLUDE_RESTRICTED_DAYS_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, body="""
select zone, date, demand from demand_long where date in (select date from restrictions where level <= 1)""")


def monthly_factor_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand factor per zone from unrestricted, complete months."""
    kept = feat.complete_months(feat.unrestricted_days(ingest.observed_demand_long(spark, root),
                                                       ingest.restriction_calendar(spark, root)), ["zone"])
    return feat.monthly_factors_from(kept, ["zone"])


MONTHLY_FACTOR_ESTIMATE_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, RESTRICTIONS_CTE, """kept as (
    select * from demand_long where date in (select date from restrictions where level <= 1)
    qualify count(*) over (partition by zone, year(date), month(date)) >= 28)""", body="""
select zone, month(date)::int as month, avg(demand) / any_value(m) as cm
from (select *, avg(demand) over (partition by zone) as m from kept) group by zone, month(date)""")


def zone_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 36 model inputs per zone and day with the observed demand, over the whole observed history."""
    return observed_panel(spark, root).select("zone", "date", "demand", *feat.MODEL_FEATURES)
