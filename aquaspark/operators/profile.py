"""Data profiling operators: summaries, missing and invalid shares, cardinality, moments, outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, columns and the share of rows that repeat an earlier row exactly (NULL and NaN compare equal)."""
    n = df.select(F.count(F.lit(1))).scalar()
    distinct = df.distinct().select(F.count(F.lit(1))).scalar()
    return df.sparkSession.range(1).select(
        n.alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.try_divide(n - distinct, n).cast("double").alias("dup_share"))


def _is_missing(c: Column, dtype) -> Column:
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def _is_valid(c: Column, dtype, date_column: bool) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType, *INTEGRAL, T.BooleanType)):
        return F.lit(True)
    if isinstance(dtype, FRACTIONAL):
        d = c.cast("double")
        return ~F.isnan(d) & (F.abs(d) != float("inf"))
    num = F.trim(c).try_cast("double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != float("inf"))
    if date_column:
        parsed = F.coalesce(F.try_to_date(F.trim(c), "d/M/yyyy"), F.try_to_date(F.trim(c), "yyyy-MM-dd"))
        return finite | parsed.isNotNull()
    return finite


def missing_report(df: DataFrame, date_columns: Sequence[str] = ("date_text",)) -> DataFrame:
    """Per column: share of missing values, and share of non-missing values that are invalid."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        miss = _is_missing(c, f.dataType)
        aggs.append(F.count_if(miss).alias(f"m{i}"))
        aggs.append(F.count_if(~miss & ~_is_valid(c, f.dataType, f.name in date_columns)).alias(f"v{i}"))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("m"), F.col(f"v{i}").alias("v"))
                                for i, f in enumerate(fields)])).alias("s")
    long = row.select("_n", stack)
    return long.select(F.col("s.column_name"), F.try_divide(F.col("s.m"), F.col("_n")).cast("double").alias("missing_share"),
                       F.try_divide(F.col("s.v"), F.col("_n") - F.col("s.m")).cast("double").alias("invalid_share"))


def cardinality_report(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column, and distinct whitespace-separated words for text columns."""
    fields = df.schema.fields
    distinct = df.agg(*[F.count_distinct(F.col(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    per_col = distinct.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").alias("n_distinct"))
                                                  for i, f in enumerate(fields)])).alias("s")).select("s.*")
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if text:
        words = df.select(*text).unpivot([], text, "column_name", "text")
        words = words.select("column_name", F.explode(F.split(F.trim(F.col("text")), r"\s+")).alias("w")).where(F.col("w") != "")
        counts = words.groupBy("column_name").agg(F.count_distinct("w").alias("n_words"))
        text_cols = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
        counts = text_cols.join(counts, "column_name", "left").select("column_name", F.coalesce("n_words", F.lit(0)).alias("n_words"))
        per_col = per_col.join(counts, "column_name", "left")
    else:
        per_col = per_col.withColumn("n_words", F.lit(None).cast("bigint"))
    return per_col.select("column_name", F.col("n_distinct").cast("bigint"), F.col("n_words").cast("bigint"))


def infer_column_roles(df: DataFrame, max_categories: int = 20) -> DataFrame:
    """datetime, binary, categorical, numeric or text per column, from its type and distinct count."""
    fields = df.schema.fields
    distinct = df.agg(*[F.count_distinct(F.col(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    entries = []
    for i, f in enumerate(fields):
        d = F.col(f"d{i}")
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            role = F.lit("datetime")
        elif isinstance(f.dataType, NUMERIC):
            role = F.when(d == 2, "binary").when(d <= max_categories, "categorical").otherwise("numeric")
        elif isinstance(f.dataType, T.BooleanType):
            role = F.when(d == 2, "binary").otherwise("categorical")
        else:
            role = F.when(d == 2, "binary").otherwise("text")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), role.alias("role"), d.cast("bigint").alias("n_distinct")))
    return distinct.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def moments(long: DataFrame, key: str, value: str) -> DataFrame:
    """n, mean, median, min, max, skewness m3/m2^1.5 and kurtosis m4/m2^2 (population moments) per key."""
    agg = long.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.median(value).alias("median"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.var_pop(value).alias("_m2"),
        F.skewness(value).alias("_skew"), F.kurtosis(value).alias("_exkurt"))
    ok = F.col("_m2") > 0
    return agg.select(key, "n", "mean", "median", "min", "max",
                      F.when(ok, F.col("_skew")).alias("skewness"),
                      F.when(ok, F.col("_exkurt") + 3).alias("kurtosis"),
                      F.when(ok, F.col("_exkurt")).alias("excess_kurtosis"))


def robust_bounds(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """p5, p50, p95 (linear interpolation) and the standard deviation of values clipped to [p5, p95]."""
    q = df.groupBy(*keys).agg(F.percentile(value, [0.05, 0.5, 0.95]).alias("_q"))
    q = q.select(*keys, F.col("_q")[0].alias("p5"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    clipped = df.join(q, list(keys)).withColumn("_c", F.least(F.greatest(F.col(value), F.col("p5")), F.col("p95")))
    rstd = clipped.groupBy(*keys).agg(F.stddev_pop("_c").alias("rstd"))
    return q.join(rstd, list(keys))


def flag_robust_outliers(df: DataFrame, keys: Sequence[str], value: str, k: float = 5.0) -> DataFrame:
    bounds = robust_bounds(df, keys, value)
    out = df.join(bounds, list(keys))
    return out.withColumn("is_outlier", F.abs(F.col(value) - F.col("p50")) > k * F.col("rstd"))


def pairwise_correlation(df: DataFrame, keys: Sequence[str], a: str, b: str) -> Column:
    """Pearson correlation over rows where both are present; NULL under 2 rows or when either is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.struct(F.count(x).alias("n"), F.covar_samp(x, y).alias("cov"), F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"))


def correlation_from(s: Column) -> Column:
    ok = (s["n"] >= 2) & (s["vx"] > 0) & (s["vy"] > 0)
    return F.when(ok, F.try_divide(s["cov"], F.sqrt(s["vx"] * s["vy"])))
