"""Calendar parts, season, annual cycle and the supply area's public holidays.

Holidays are computed from rules as a column expression of the date, so no calendar
table has to be shipped or joined: New Zealand national holidays and the Wellington
regional anniversary, with the weekend observance rules, Easter by the Gregorian
computus, nth-weekday holidays and the legislated Matariki dates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legislated Matariki public holiday dates (New Zealand, from 2022).
MATARIKI = {
    2022: (6, 24), 2023: (7, 14), 2024: (6, 28), 2025: (6, 20), 2026: (7, 10),
    2027: (6, 25), 2028: (7, 14), 2029: (7, 6), 2030: (6, 21), 2031: (7, 11),
    2032: (7, 2), 2033: (6, 24), 2034: (7, 7), 2035: (6, 29), 2036: (7, 18),
    2037: (7, 10), 2038: (6, 25), 2039: (7, 15), 2040: (7, 6), 2041: (7, 19),
    2042: (7, 11), 2043: (7, 3), 2044: (6, 24), 2045: (7, 7), 2046: (6, 29),
    2047: (7, 19), 2048: (7, 3), 2049: (6, 25), 2050: (7, 15), 2051: (6, 30),
    2052: (6, 21),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month) -> Column:
    """1 for March-May, 2 for June-August, 3 for September-November, 4 for December-February."""
    m = _col(month)
    return (
        F.when(m.isin(3, 4, 5), 1)
        .when(m.isin(6, 7, 8), 2)
        .when(m.isin(9, 10, 11), 3)
        .when(m.isin(12, 1, 2), 4)
        .cast("int")
    )


def days_in_month(date) -> Column:
    return F.dayofmonth(F.last_day(_col(date)))


def annual_cycle(day_of_year, period: int = 365) -> Column:
    """``cos(2 pi (d mod period) / period)`` on the input's day-of-year number."""
    d = _col(day_of_year)
    return F.cos(F.lit(2 * math.pi) * F.pmod(d, F.lit(period)) / F.lit(period))


def calendar_columns(date: str = "date", day_of_year: str = "day_of_year") -> dict[str, Column]:
    """wday (Monday 0), month, mday (days in the month), doy, season, ancyc."""
    d = F.col(date)
    return {
        "wday": F.weekday(d).cast("int"),
        "month": F.month(d).cast("int"),
        "mday": days_in_month(d).cast("int"),
        "doy": F.dayofyear(d).cast("int"),
        "season": season(F.month(d)),
        "ancyc": annual_cycle(F.col(day_of_year)),
    }


def _easter_sunday(y: Column) -> Column:
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def _nth_monday(y: Column, month: int, n: int) -> Column:
    first = F.make_date(y, F.lit(month), F.lit(1))
    return F.date_add(first, (F.pmod(-F.weekday(first), F.lit(7)) + 7 * (n - 1)).cast("int"))


def _mondayised(d: Column, y: Column, from_year: int) -> Column:
    """Observed Monday of a single holiday that falls on a weekend (rule in force from ``from_year``)."""
    wd = F.weekday(d)
    return F.when((y >= from_year) & (wd == 5), F.date_add(d, 2)).when((y >= from_year) & (wd == 6), F.date_add(d, 1))


def _pair_observed(first_day: Column) -> list[Column]:
    """Observed days for a two-day pair (Christmas and Boxing Day, 1 and 2 January)."""
    wd = F.weekday(first_day)
    return [
        F.when(wd == 5, F.date_add(first_day, 2)),
        F.when(wd == 5, F.date_add(first_day, 3)),
        F.when(wd == 6, F.date_add(first_day, 2)),
        F.when(wd == 4, F.date_add(first_day, 3)),
    ]


def _matariki(y: Column) -> Column:
    expr = None
    for year, (m, d) in MATARIKI.items():
        cond = y == year
        value = F.make_date(F.lit(year), F.lit(m), F.lit(d))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _wellington_anniversary(y: Column) -> Column:
    jan22 = F.make_date(y, F.lit(1), F.lit(22))
    wd = F.weekday(jan22)
    return F.when(wd <= 3, F.date_sub(jan22, wd)).otherwise(F.date_add(jan22, 7 - wd))


def holiday_dates(year) -> Column:
    """Array of the holiday dates (actual and observed) of a year; NULL entries are skipped."""
    y = _col(year).cast("int")
    new_year = F.make_date(y, F.lit(1), F.lit(1))
    waitangi = F.make_date(y, F.lit(2), F.lit(6))
    anzac = F.make_date(y, F.lit(4), F.lit(25))
    christmas = F.make_date(y, F.lit(12), F.lit(25))
    easter = _easter_sunday(y)
    entries = [
        new_year,
        F.date_add(new_year, 1),
        *_pair_observed(new_year),
        _wellington_anniversary(y),
        waitangi,
        _mondayised(waitangi, y, 2014),
        F.date_sub(easter, 2),
        F.date_add(easter, 1),
        anzac,
        _mondayised(anzac, y, 2014),
        _nth_monday(y, 6, 1),
        _matariki(y),
        F.when(y == 2022, F.make_date(F.lit(2022), F.lit(9), F.lit(26))),  # one-off memorial day
        _nth_monday(y, 10, 4),
        christmas,
        F.date_add(christmas, 1),
        *_pair_observed(christmas),
    ]
    return F.array(*entries)


def is_holiday(date) -> Column:
    """1 on a national or Wellington regional public holiday (actual or observed day), else 0."""
    d = _col(date)
    hit = F.exists(holiday_dates(F.year(d)), lambda x: x == d)
    return F.when(d.isNull(), None).otherwise(F.coalesce(hit, F.lit(False)).cast("int"))


def with_holidays(days: DataFrame) -> DataFrame:
    """``days`` with ``is_holiday`` of their ``date``.

    The rules are evaluated once per year and not for every row: the holidays of all years, about
    two MB, are sent to every task.
    """
    years = days.sparkSession.range(1, 10_000)
    holidays = years.select(F.explode(F.array_distinct(holiday_dates("id"))).alias("_holiday")).where("_holiday is not null")
    joined = days.join(F.broadcast(holidays), F.col("date") == F.col("_holiday"), "left")
    return joined.withColumn("is_holiday", F.when(F.col("date").isNotNull(), F.col("_holiday").isNotNull().cast("int"))).drop("_holiday")
