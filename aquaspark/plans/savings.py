"""What watering restrictions saved, against the demand that the weather alone would have led to."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.models import moments
from aquaspark.plans import ingest

WEATHER = ("tmax", "sun", "pe", "kerburnrain", "aquifer")
#: Up to this level restrictions don't change demand noticeably; these days tell what the weather leads to.
FREE_LEVEL = 1

_RESULT = "zone string, year int, level int, n_days long, mean_demand double, mean_expected double, saving double"


def savings(days: DataFrame) -> DataFrame:
    """(zone, year, level, n_days, mean_demand, mean_expected, saving) for each level above FREE_LEVEL in ``days(zone, date, level, demand, WEATHER)``.

    Each zone and year has its own least-squares fit on the free days. One matrix of sums per
    zone, year and level gives the fits and all means. Days with a missing value don't count.
    ``mean_expected`` and ``saving`` are null where a year's free days don't determine the fit.
    """
    names = [*WEATHER, "demand"]
    whole = days.dropna(subset=["level", *names]).withColumn("year", F.year("date"))
    sums = moments.cross_products(moments.standardized(whole, WEATHER), ["zone", "year", "level"], names)

    def compare(parts: pd.DataFrame) -> pd.DataFrame:
        made = {level: moments.matrix(p) for level, p in zip(parts["level"], parts["products"])}
        free, weights, out = [m for level, m in made.items() if level <= FREE_LEVEL], None, []
        if free:
            fit = moments.Spectrum(sum(free), range(1, len(WEATHER) + 1), len(names))
            weights = fit.ridge() if fit.determined else None
        for level, m in made.items():
            if level > FREE_LEVEL:
                demand, expected = m[0, -1] / m[0, 0], None if weights is None else float(m[0] @ weights / m[0, 0])
                out.append((parts["zone"].iloc[0], parts["year"].iloc[0], level, round(m[0, 0]), demand, expected, 1 - demand / expected if expected else None))
        return pd.DataFrame(out, columns=[field.split()[0] for field in _RESULT.split(", ")]).astype({"mean_expected": float, "saving": float})

    return sums.groupBy("zone", "year").applyInPandas(compare, _RESULT).replace(float("nan"), None)


def restriction_savings(spark: SparkSession, root: str) -> DataFrame:
    """How much demand each restriction level saved per zone and year."""
    days = ingest.observed_demand_long(spark, root).join(ingest.observed_weather_daily(spark, root), "date")
    return savings(days.join(ingest.restriction_calendar(spark, root), "date"))
