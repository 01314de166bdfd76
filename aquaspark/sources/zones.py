"""Zone dimension: response coefficients, name spellings and wide-to-long unpivots keyed by zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.functions import names


def zone_coefficients(coef: DataFrame) -> DataFrame:
    """One row per zone file: ``x1..x4`` are the temperature response C1..C4, ``x7, x8`` the rain response."""
    return coef.select(
        names.zone_from_coef_file("coef_file").alias("zone"),
        F.col("x1").alias("c1"),
        F.col("x2").alias("c2"),
        F.col("x3").alias("c3"),
        F.col("x4").alias("c4"),
        F.col("x7").alias("cp1"),
        F.col("x8").alias("cp2"),
    )


def zone_names(coef: DataFrame) -> DataFrame:
    """Every spelling of each zone: display, plain, folder, scenario column and table column."""
    zone = names.zone_from_coef_file("coef_file")
    return coef.select(
        zone.alias("zone"),
        names.plain_name(zone).alias("plain"),
        names.folder_name(zone).alias("folder"),
        names.scenario_column_name(zone).alias("scenario_column"),
        names.table_column_name(zone).alias("table_column"),
    )


def unpivot_zone_columns(wide: DataFrame, ids: Sequence[str], zone_cols: Sequence[str], value: str,
                         zones: DataFrame) -> DataFrame:
    """One row per (ids, zone) from a table with one column per zone (table-column spelling).

    Columns are matched to zones by exact spelling through an equi-join with the zone dimension.
    """
    long = wide.unpivot(list(ids), list(zone_cols), "table_column", value)
    return long.join(zones.select("zone", "table_column"), "table_column").drop("table_column")


def monthly_factors_long(factors: DataFrame, zones: DataFrame) -> DataFrame:
    zone_cols = [c for c in factors.columns if c != "month"]
    out = unpivot_zone_columns(factors.withColumn("month", F.col("month").cast("int")), ["month"], zone_cols, "cm", zones)
    return out.select("zone", "month", F.col("cm").cast("double"))


def zone_profiles(coef: DataFrame, factors_long: DataFrame) -> DataFrame:
    """One row per zone with its spellings, response coefficients and the factors of its twelve months."""
    names_ = zone_names(coef)
    coefs = zone_coefficients(coef)
    months = factors_long.groupBy("zone").agg(
        F.array(*[F.min(F.when(F.col("month") == m, F.struct("cm")))["cm"] for m in range(1, 13)]).alias("cm_by_month"))
    return names_.join(coefs, "zone").join(months, "zone", "left")


def zone_array(profiles: DataFrame):
    """The zone dimension as one sorted array column (a scalar subquery), for exploding onto daily rows."""
    cols = [c for c in profiles.columns]
    return profiles.select(F.sort_array(F.collect_list(F.struct(*cols)))).scalar()


def factor_for_month(cm_by_month, month):
    """A zone's factor for ``month``."""
    return F.get(cm_by_month, month - 1)
