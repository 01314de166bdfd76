"""Ingest jobs: raw tables to typed, keyed, long frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.plans.common import (BASELINE_LONG_CTE, DEMAND_LONG_CTE, PRIOR_CTE, RESTRICTIONS_CTE,
                                    WEATHER_DAILY_CTE, ZONES_CTE, with_ctes)
from aquaspark.sources import observations, scenarios, weather
from aquaspark.sources import zones as zone_src
from aquaspark.sources.tables import read_table


def zones_of(spark: SparkSession, root: str) -> DataFrame:
    return zone_src.zone_names(read_table(spark, root, "zone_coefficients"))


def zone_coefficients_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Temperature (c1..c4) and rain (cp1, cp2) response coefficients per zone."""
    return zone_src.zone_coefficients(read_table(spark, root, "zone_coefficients"))


ZONE_COEFFICIENTS_PARSED_SQL = """
select regexp_replace(coef_file, ' xpARA\\.csv$', '') as zone, x1 as c1, x2 as c2, x3 as c3, x4 as c4, x7 as cp1, x8 as cp2
from zone_coefficients
"""


def zone_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Display, plain, folder and scenario-column spellings of every zone."""
    return zones_of(spark, root).select("zone", "plain", "folder", "scenario_column")


ZONE_NAME_MAP_SQL = """
with z as (select regexp_replace(coef_file, ' xpARA\\.csv$', '') as zone from zone_coefficients)
select zone, replace(replace(zone, '(', ''), ')', '') as plain,
       replace(replace(replace(zone, '(', ''), ')', ''), ' ', '') as folder,
       'PCD_' || replace(replace(replace(zone, '(', ''), ')', ''), ' ', '_') as scenario_column
from z
"""


def monthly_factors_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per (zone, month) of the monthly demand factor table."""
    return zone_src.monthly_factors_long(read_table(spark, root, "monthly_factors"), zones_of(spark, root))


MONTHLY_FACTORS_LONG_SQL = with_ctes(ZONES_CTE, body="""
select z.zone, u.month::int as month, u.cm
from (unpivot monthly_factors on columns(* exclude (month)) into name table_column value cm) u
join zones z using (table_column)
""")


def observed_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Newest weather extract, one row per parsed date, recharge and WV rain rescaled, NaN as NULL."""
    return weather.observed_weather(read_table(spark, root, "weather_obs"))


OBSERVED_WEATHER_DAILY_SQL = with_ctes(WEATHER_DAILY_CTE, body="select * from weather_daily")


def observed_baseline_long(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's external baseline estimate per day of the newest extract."""
    return weather.observed_baseline_long(read_table(spark, root, "weather_obs"), zones_of(spark, root))


OBSERVED_BASELINE_LONG_SQL = with_ctes(ZONES_CTE, BASELINE_LONG_CTE,
                                       body="select zone, date, case when isnan(stat) then null else stat end as stat from baseline_long")


def observed_demand_long(spark: SparkSession, root: str) -> DataFrame:
    """(zone, date, demand) for every observed cell of the wide demand table."""
    return observations.observed_demand_long(read_table(spark, root, "demand_obs"), zones_of(spark, root))


OBSERVED_DEMAND_LONG_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, body="select * from demand_long")


def restriction_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dated restriction levels."""
    return observations.restriction_calendar(read_table(spark, root, "restriction_levels"))


RESTRICTION_CALENDAR_SQL = with_ctes(RESTRICTIONS_CTE, body="select * from restrictions")


def prior_forecasts_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Earlier prediction files as long rows with period, zone and parsed date; every row kept."""
    return observations.prior_forecasts(read_table(spark, root, "prior_forecasts"), zones_of(spark, root))


PRIOR_FORECASTS_PARSED_SQL = with_ctes(ZONES_CTE, PRIOR_CTE, body="select * from prior")


def scenario_days(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily rows per (scenario, replicate, date) parsed from raw scenario lines."""
    return scenarios.scenario_days(read_table(spark, root, "scenario_lines"))


SCENARIO_LINES_CTES = [
    """lines as (select distinct on (source_file, line_no) * from scenario_lines order by source_file, line_no, received_at)""",
    """header as (
        select source_file, (line_no - 6)::int as position, trim(split_part(regexp_replace(line, '\\r$', ''), ',', 1)) as name
        from lines where line_no between 7 and 50)""",
    """data as (
        select source_file, line_no, line, received_at, regexp_replace(line, '\\r$', '') as t,
               string_split(regexp_replace(line, '\\r$', ''), ',') as f
        from lines where line_no > 50 and trim(regexp_replace(line, '\\r$', '')) <> '')""",
    """typed as (
        select *,
            regexp_full_match(trim(f[1]), '[+-]?[0-9]{1,9}') and regexp_full_match(trim(f[2]), '[+-]?[0-9]{1,9}')
                and regexp_full_match(trim(f[3]), '[+-]?[0-9]{1,9}') as ints_ok
        from data)""",
    """classified as (
        select *,
            case when len(f) <> 47 then 'field_count'
                 when not ints_ok then 'not_integer'
                 when not (trim(f[3])::int between 1 and 9999 and trim(f[2])::int >= 1
                           and trim(f[2])::int <= dayofyear(make_date(trim(f[3])::int, 12, 31))) then 'bad_date'
            end as reason
        from typed)""",
    """accepted as (
        select split_part(source_file, '.', 1) as scenario, source_file, trim(f[1])::int as replicate,
               trim(f[2])::int as day_of_year, trim(f[3])::int as year,
               (make_date(trim(f[3])::int, 1, 1) + (trim(f[2])::int - 1))::date as date, f, received_at, line_no
        from classified where reason is null)""",
    """dedup as (
        select distinct on (scenario, replicate, date) * from accepted
        order by scenario, replicate, date, received_at desc, line_no desc)""",
]


def _field(pos: str) -> str:
    return (f"(case when trim(f[{pos} + 3]) = '' or lower(trim(f[{pos} + 3])) = 'nan' then null "
            f"else try_cast(trim(f[{pos} + 3]) as double) end)")


SCENARIO_DAYS_SQL = with_ctes(*SCENARIO_LINES_CTES, """layout as (
        select source_file,
            min(position) filter (where name = 'Aquifer Recharge 12.') as a_pos,
            min(position) filter (where name = 'Potential Evaporatio') as pe_pos,
            min(position) filter (where name = 'Max temp') as t_pos,
            min(position) filter (where name = 'SunshineHrs') as s_pos,
            min(position) filter (where name = 'WVRain') as wv_pos,
            min(position) filter (where name = 'KelburnRain') as k_pos
        from header group by source_file)""", body=f"""
select d.scenario, d.replicate, d.date, d.day_of_year, d.year,
       {_field('l.a_pos')} / 5 as aquifer, {_field('l.pe_pos')} as pe, {_field('l.t_pos')} as tmax,
       {_field('l.s_pos')} as sun, {_field('l.wv_pos')} / 21 as wvrain, {_field('l.k_pos')} as kerburnrain
from dedup d join layout l using (source_file)
""")


def scenario_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scenario data lines that cannot be read, with the reason."""
    return scenarios.line_rejects(read_table(spark, root, "scenario_lines"))


SCENARIO_LINE_REJECTS_SQL = with_ctes(*SCENARIO_LINES_CTES[:5],
                                      body="select source_file, line_no, reason, line from classified where reason is not null")


def scenario_baselines_long(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's baseline estimate per scenario day, from the PCD columns matched by exact name."""
    return scenarios.scenario_baselines_long(read_table(spark, root, "scenario_lines"), zones_of(spark, root))


SCENARIO_BASELINES_LONG_SQL = with_ctes(ZONES_CTE, *SCENARIO_LINES_CTES, body=f"""
select d.scenario, d.replicate, d.date, z.zone, {_field('h.position')} as stat
from dedup d
join header h on h.source_file = d.source_file and starts_with(h.name, 'PCD_')
join zones z on z.plain = replace(regexp_replace(h.name, '^PCD_', ''), '_', ' ')
""")
