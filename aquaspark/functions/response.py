"""Zone response curves to temperature and rain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temperature_response(tmax: Column, c1: Column, c2: Column, c3: Column, c4: Column) -> Column:
    """``C1 + C2 * tanh((Tmax - C3) / C4)``."""
    return c1 + c2 * F.tanh((tmax - c3) / c4)


def rain_response(rain3: Column, cp1: Column, cp2: Column) -> Column:
    """``1 - CP1 * (1 - exp(-CP2 * rain3))`` with ``rain3`` the 3-day mean rain."""
    return F.lit(1.0) - cp1 * (F.lit(1.0) - F.exp(-cp2 * rain3))
