"""Shared SQL fragments (DuckDB dialect) used to state what the jobs compute."""

from __future__ import annotations


def day_first_or_iso(col: str) -> str:
    return (f"coalesce(try_strptime(trim({col}), '%d/%m/%Y'), try_strptime(trim({col}), '%Y-%m-%d'))::date")


def nan_null(col: str) -> str:
    return f"(case when isnan({col}) then null else {col} end)"


ZONES_CTE = """zones as (
    select regexp_replace(coef_file, ' xpARA\\.csv$', '') as zone,
           replace(replace(regexp_replace(coef_file, ' xpARA\\.csv$', ''), '(', ''), ')', '') as plain,
           lower(replace(replace(replace(regexp_replace(coef_file, ' xpARA\\.csv$', ''), '(', ''), ')', ''), ' ', '_')) as table_column,
           replace(replace(replace(regexp_replace(coef_file, ' xpARA\\.csv$', ''), '(', ''), ')', ''), ' ', '') as folder
    from zone_coefficients
)"""

WEATHER_DAILY_CTE = f"""weather_daily as (
    select distinct {day_first_or_iso('date_text')} as date,
           day_of_year,
           {nan_null('aquifer')} / 5 as aquifer,
           {nan_null('pe')} as pe,
           {nan_null('tmax')} as tmax,
           {nan_null('sun')} as sun,
           {nan_null('wvrain')} / 21 as wvrain,
           {nan_null('kerburnrain')} as kerburnrain,
           {nan_null('soil_moisture')} as soil_moisture
    from weather_obs
    where extracted_at = (select max(extracted_at) from weather_obs)
      and {day_first_or_iso('date_text')} is not null
)"""

DEMAND_LONG_CTE = """demand_long as (
    select z.zone, u.date, u.demand
    from (
        unpivot (select try_strptime(trim(date_text), '%Y-%m-%d')::date as date, * exclude (date_text) from demand_obs)
        on columns(* exclude (date)) into name table_column value demand
    ) u
    join zones z using (table_column)
    where u.demand is not null and not isnan(u.demand) and u.date is not null
)"""

RESTRICTIONS_CTE = """restrictions as (
    select try_strptime(trim(date_text), '%d/%m/%Y')::date as date, restriction_level as level
    from restriction_levels
    where try_strptime(trim(date_text), '%d/%m/%Y') is not null
)"""

TARGET_JOIN_CTE = """target_join as (
    select b.zone, b.date, d.demand, coalesce(r.level, 0) as restriction_level
    from baseline_long b
    left join demand_long d on d.zone = b.zone and d.date = b.date
    left join restrictions r on r.date = b.date
)"""

BASELINE_LONG_CTE = f"""baseline_wide as (
    select distinct {day_first_or_iso('date_text')} as date, * exclude (extract_file, extracted_at, date_text, day_of_year,
           aquifer, pe, tmax, sun, wvrain, kerburnrain, soil_moisture)
    from weather_obs
    where extracted_at = (select max(extracted_at) from weather_obs)
      and {day_first_or_iso('date_text')} is not null
),
baseline_filled as (
    select date, coalesce(columns(* exclude (date)), 'nan'::double) from baseline_wide
),
baseline_long as (
    select z.zone, u.date, case when isnan(u.stat) then null else u.stat end as stat
    from (unpivot baseline_filled on columns(* exclude (date)) into name table_column value stat) u
    join zones z using (table_column)
)"""

PRIOR_CTE = f"""prior as (
    select split_part(f.source_file, '/', 1) as period, z.zone, {day_first_or_iso('f.date_text')} as date,
           f.prediction, f.restriction_level
    from prior_forecasts f
    left join zones z on z.plain = regexp_replace(split_part(f.source_file, '/', -1), '\\.csv$', '')
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "with " + ",\n".join(ctes) + "\n" + body
