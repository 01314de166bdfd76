"""Window operators over daily series.

A series is identified by its key columns ``keys`` and ordered by ``order`` (a date). Time is
row position: windows use ROWS frames and never check for gaps between dates. All window
specs of one series share the partitioning on ``keys``, so a chain of these operators costs
one exchange and a sort per distinct ordering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(keys: Sequence[str], order: str = "date"):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def up_to_current(keys: Sequence[str], order: str = "date"):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def series_mean(c: Column, keys: Sequence[str]) -> Column:
    return F.avg(c).over(Window.partitionBy(*keys))


def fill_series_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs by the mean of the non-NULL values of the whole series (future rows included)."""
    return df.withColumns({c: F.coalesce(F.col(c), series_mean(F.col(c), keys)) for c in cols})


def antecedent_sum_columns(x: Column, keys: Sequence[str], ns: Sequence[int], order: str = "date") -> dict[int, Column]:
    """Sum over the ``n-1`` rows before the current row, defined only when all ``n`` rows are present."""
    w = series_window(keys, order)
    out = {}
    for n in ns:
        full = F.count(x).over(w.rowsBetween(1 - n, 0)) == n
        out[n] = F.when(full, F.sum(x).over(w.rowsBetween(1 - n, -1)))
    return out


def antecedent_sums(df: DataFrame, keys: Sequence[str], col: str, ns: Sequence[int] = range(2, 8),
                    prefix: str = "rain_l", order: str = "date", fill_mean: bool = True) -> DataFrame:
    """``<prefix><n>`` antecedent sums; undefined values take the series mean of the defined ones."""
    raw = antecedent_sum_columns(F.col(col), keys, ns, order)
    df = df.withColumns({f"{prefix}{n}": c for n, c in raw.items()})
    if fill_mean:
        df = fill_series_mean(df, keys, [f"{prefix}{n}" for n in ns])
    return df


def rolling_mean(x: Column, keys: Sequence[str], n: int = 3, order: str = "date") -> Column:
    """Trailing mean including the current row; NULL until ``n`` non-NULL rows are in the window."""
    w = series_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def lag_backfill(x: Column, keys: Sequence[str], k: int, order: str = "date") -> Column:
    """Value ``k`` rows earlier; the first ``k`` rows take the first row's value."""
    return F.coalesce(F.lag(x, k).over(series_window(keys, order)), F.first(x).over(whole_series(keys, order)))


def forward_back_fill(x: Column, keys: Sequence[str], order: str = "date") -> Column:
    """Latest earlier non-NULL value, else the earliest later one (the series' first non-NULL)."""
    return F.coalesce(
        x,
        F.last(x, ignorenulls=True).over(up_to_current(keys, order)),
        F.first(x, ignorenulls=True).over(whole_series(keys, order)),
    )


def lag_then_fill(x: Column, keys: Sequence[str], k: int, order: str = "date") -> Column:
    """Shift by ``k`` rows, then forward fill, then back fill."""
    lagged = F.lag(x, k).over(series_window(keys, order))
    return F.coalesce(
        lagged,
        F.last(lagged, ignorenulls=True).over(up_to_current(keys, order)),
        F.first(lagged, ignorenulls=True).over(whole_series(keys, order)),
    )


def first_difference(df: DataFrame, keys: Sequence[str], col: str, out: str = "diff", order: str = "date") -> DataFrame:
    """``x - previous x`` after dropping NULL rows; the first row of each series is dropped."""
    present = df.where(F.col(col).isNotNull())
    prev = F.lag(F.col(col)).over(series_window(keys, order))
    return (
        present.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull())
        .withColumn(out, F.col(col) - F.col("_prev"))
        .drop("_prev")
    )


def _block_plan(decay: float, max_scale: float = 1e8, tol: float = 1e-18) -> tuple[int, int]:
    """Block length B (so that decay**-B stays below ``max_scale``) and the number of earlier blocks kept."""
    if not 0.0 < decay < 1.0:
        raise ValueError("decay must lie strictly between 0 and 1")
    block = max(1, int(math.log(max_scale) / -math.log(decay)))
    carry = max(1, math.ceil(math.log(tol) / (block * math.log(decay))))
    return block, carry


def linear_recurrence(df: DataFrame, keys: Sequence[str], col: str, out: str, decay: float, gain: float = 1.0,
                      order: str = "date") -> DataFrame:
    """``y[0] = 0``; ``y[i] = decay * y[i-1] + gain * x[i]`` per series, in row order.

    The first row's input is ignored. Computed exactly (to double precision) with O(n) window
    work: rows are cut into blocks of B rows; inside a block the recurrence is a running sum of
    inputs rescaled by ``decay**-offset``; the state entering a block is the sum of the previous
    blocks' end values, weighted by powers of ``decay**B``, keeping as many blocks as needed for
    the dropped weight to fall below 1e-18 of the state.
    """
    block, carry = _block_plan(decay)
    w = series_window(keys, order)
    r = F.col("_r")
    offset = F.pmod(r, F.lit(block))
    staged = (
        df.withColumn("_r", F.row_number().over(w) - 1)
        .withColumn("_u", F.when(F.col("_r") == 0, F.lit(0.0)).otherwise(F.col(col).cast("double") * gain))
        .withColumn("_o", offset)
        .withColumn("_b", F.floor(r / block))
        .withColumn("_wv", F.col("_u") * F.pow(F.lit(decay), -F.col("_o")))
    )
    wb = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_l", F.sum("_wv").over(wb) * F.pow(F.lit(decay), F.col("_o")))
    step = decay ** block
    end_state = F.col("_l")
    for m in range(1, carry + 1):
        end_state = end_state + F.lit(step ** m) * F.coalesce(F.lag("_l", m * block).over(w), F.lit(0.0))
    staged = staged.withColumn("_e", F.when(F.col("_o") == block - 1, end_state))
    entering = F.last("_e", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    result = F.col("_l") + F.pow(F.lit(decay), F.col("_o") + 1) * F.coalesce(entering, F.lit(0.0))
    return staged.withColumn(out, result).drop("_r", "_u", "_o", "_b", "_wv", "_l", "_e")


def antecedent_precipitation_index(df: DataFrame, keys: Sequence[str], col: str, out: str = "api",
                                   alpha: float = 0.8, order: str = "date") -> DataFrame:
    """``API[0] = 0``; ``API[i] = alpha * API[i-1] + rain[i]``."""
    return linear_recurrence(df, keys, col, out, decay=alpha, gain=1.0, order=order)


def linear_reservoir(df: DataFrame, keys: Sequence[str], col: str, out: str = "storage",
                     k: float = 0.2, order: str = "date") -> DataFrame:
    """``S[0] = 0``; ``S[i] = c * S[i-1] + (1 - c) * rain[i] / k`` with ``c = exp(-k)``."""
    c = math.exp(-k)
    return linear_recurrence(df, keys, col, out, decay=c, gain=(1.0 - c) / k, order=order)
