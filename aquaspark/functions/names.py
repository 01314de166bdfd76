"""Zone name spellings.

A zone has one display name (``Summit High (Ridgeway)``) and three derived spellings:
``plain`` without parentheses, ``folder`` without parentheses or spaces, the scenario
column ``PCD_<plain with underscores>`` and the table column (lower case, underscores).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COEF_SUFFIX = " xpARA.csv"  # suffix of every response-coefficient file name


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_from_coef_file(c) -> Column:
    """Display name: the coefficient file name without its trailing suffix."""
    return F.regexp_replace(_col(c), r" xpARA\.csv$", "")


def plain_name(c) -> Column:
    return F.translate(_col(c), "()", "")


def folder_name(c) -> Column:
    return F.translate(_col(c), "() ", "")


def scenario_column_name(c) -> Column:
    return F.concat(F.lit("PCD_"), F.translate(plain_name(c), " ", "_"))


def table_column_name(c) -> Column:
    return F.lower(F.translate(plain_name(c), " ", "_"))


def scenario_column_to_plain(c) -> Column:
    """``PCD_North_Shore_Summit`` -> ``North Shore Summit``."""
    return F.translate(F.regexp_replace(_col(c), r"^PCD_", ""), "_", " ")
