"""Date parsing and formatting for the mixed day-first and ISO texts found in the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "d/M/yyyy"
ISO = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c) -> Column:
    """``dd/mm/yyyy`` or ``d/m/yyyy`` after trimming; NULL when it does not parse."""
    return F.try_to_date(F.trim(_col(c)), DAY_FIRST)


def parse_iso(c) -> Column:
    return F.try_to_date(F.trim(_col(c)), ISO)


def parse_mixed_date(c) -> Column:
    """Day-first text, else ISO text; NULL when neither parses."""
    return F.coalesce(parse_day_first(c), parse_iso(c))


def format_day_first(c) -> Column:
    return F.date_format(_col(c), "dd/MM/yyyy")


def days_in_year(year) -> Column:
    y = _col(year)
    return F.dayofyear(F.make_date(y, F.lit(12), F.lit(31)))


def date_from_year_doy(year, doy) -> Column:
    """The ``doy``-th day of ``year``; NULL when the day does not exist in that year."""
    y, d = _col(year), _col(doy)
    valid = (y >= 1) & (y <= 9999) & (d >= 1) & (d <= days_in_year(y))
    return F.when(valid, F.date_add(F.make_date(y, F.lit(1), F.lit(1)), d - 1))
