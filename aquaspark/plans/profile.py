"""Profiling jobs over the raw and cleaned weather, demand and scenario tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators import profile as P
from aquaspark.plans import ingest
from aquaspark.plans.common import DEMAND_LONG_CTE, WEATHER_DAILY_CTE, ZONES_CTE, day_first_or_iso, with_ctes
from aquaspark.sources import scenarios
from aquaspark.sources.tables import read_table
from aquaspark.sources.weather import DRIVERS, MEASURES

WEATHER_RAW_COLUMNS = ["extract_file", "extracted_at", "date_text", "day_of_year", "aquifer", "pe", "tmax", "sun", "wvrain",
                       "kerburnrain", "soil_moisture", "harbour_flats", "eastbay", "kowhai_valley", "upper_kowhai", "ridgeway",
                       "summit_high_ridgeway", "summit_high_western", "summit_low_level", "north_shore_summit",
                       "north_shore_ridgeway"]


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and share of duplicate rows of the raw weather table."""
    return P.dataset_summary(read_table(spark, root, "weather_obs"))


def _raw_weather_columns_sql(expr) -> str:
    return " union all ".join(expr(c) for c in WEATHER_RAW_COLUMNS)


DATASET_SUMMARY_SQL = """
select (select count(*) from weather_obs) as n_rows, (select count(*) from (describe weather_obs))::int as n_columns,
       ((select count(*) from weather_obs) - (select count(*) from (select distinct * from weather_obs)))::double
       / (select count(*) from weather_obs) as dup_share"""


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing and of invalid values per column of the raw weather table."""
    return P.missing_report(read_table(spark, root, "weather_obs"))


def _missing_sql(c: str) -> str:
    if c in ("extract_file", "date_text"):
        miss = f"({c} is null or trim({c}) = '')"
        num = f"try_cast(trim({c}) as double)"
        valid = f"({num} is not null and isfinite({num}))"
        if c == "date_text":
            valid = f"({valid} or {day_first_or_iso(c)} is not null)"
    elif c in ("extracted_at", "day_of_year"):
        miss, valid = f"({c} is null)", "true"
    else:
        miss, valid = f"({c} is null)", f"isfinite({c})"
    return (f"select '{c}' as column_name, avg({miss}::int) as missing_share, "
            f"case when count(*) filter (where not {miss}) > 0 then (count(*) filter (where not {miss} and not {valid}))::double "
            f"/ count(*) filter (where not {miss}) end as invalid_share from weather_obs")


MISSING_REPORT_SQL = _raw_weather_columns_sql(_missing_sql)


def cardinality_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per raw weather column, and distinct words for text columns."""
    return P.cardinality_report(read_table(spark, root, "weather_obs"))


def _cardinality_sql(c: str) -> str:
    words = "null::bigint"
    if c in ("extract_file", "date_text"):
        words = (f"(select count(distinct w) from (select unnest(regexp_split_to_array(trim({c}), '\\s+')) as w from weather_obs) "
                 f"where w <> '')")
    return f"select '{c}' as column_name, count(distinct {c}) as n_distinct, {words} as n_words from weather_obs"


CARDINALITY_REPORT_SQL = _raw_weather_columns_sql(_cardinality_sql)


def cardinality_approx(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct field texts per (scenario file, field position), one pass with mergeable sketches."""
    lines = read_table(spark, root, "scenario_lines").where(F.col("line_no") > scenarios.PREAMBLE_LAST)
    fields = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)
    staged = lines.select("source_file", fields.alias("f"))
    aggs = [F.max(F.size("f")).alias("_width")]
    for i in range(1, scenarios.N_FIELDS + 1):
        v = F.trim(F.element_at("f", i))
        aggs.append(F.hll_sketch_agg(F.when((F.size("f") >= i) & (v != ""), v), lg_k).alias(f"h{i}"))
    sketches = staged.groupBy("source_file").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.hll_sketch_estimate(F.col(f"h{i}")).alias("approx_distinct"))
                        for i in range(1, scenarios.N_FIELDS + 1)])
    long = sketches.select("source_file", "_width", F.explode(entries).alias("e"))
    return long.where(F.col("e.position") <= F.col("_width")).select(
        "source_file", F.col("e.position").cast("int").alias("position"), F.col("e.approx_distinct").cast("bigint").alias("approx_distinct"))


def infer_column_roles(spark: SparkSession, root: str, max_categories: int = 20) -> DataFrame:
    """Role of each column of the cleaned weather series: datetime, binary, categorical, numeric or text."""
    return P.infer_column_roles(ingest.observed_weather_daily(spark, root), max_categories)


INFER_COLUMN_ROLES_SQL = with_ctes(WEATHER_DAILY_CTE, body=" union all ".join(
    [f"select 'date' as column_name, 'datetime' as role, count(distinct date) as n_distinct from weather_daily"]
    + [f"select '{c}', case when count(distinct {c}) = 2 then 'binary' when count(distinct {c}) <= 20 then 'categorical' "
       f"else 'numeric' end, count(distinct {c}) from weather_daily" for c in ["day_of_year", *MEASURES]]))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Moments of each weather measure and of each zone's demand."""
    w = ingest.observed_weather_daily(spark, root)
    wl = w.unpivot([], MEASURES, "series", "value")
    dl = ingest.observed_demand_long(spark, root).select(F.col("zone").alias("series"), F.col("demand").alias("value"))
    return P.moments(wl.unionByName(dl), "series", "value")


DESCRIBE_COLUMNS_SQL = with_ctes(ZONES_CTE, WEATHER_DAILY_CTE, DEMAND_LONG_CTE, """vals as (
    select series, value from (unpivot weather_daily on aquifer, pe, tmax, sun, wvrain, kerburnrain, soil_moisture
        into name series value value) union all select zone, demand from demand_long)""",
    """m as (select series, count(value) as n, avg(value) as mean, median(value) as median, min(value) as min, max(value) as max,
        var_pop(value) as m2 from vals where value is not null group by series)""", body="""
select m.series, m.n, m.mean, m.median, m.min, m.max,
       case when m.m2 > 0 then avg((v.value - m.mean) ^ 3) / m.m2 ^ 1.5 end as skewness,
       case when m.m2 > 0 then avg((v.value - m.mean) ^ 4) / m.m2 ^ 2 end as kurtosis,
       case when m.m2 > 0 then avg((v.value - m.mean) ^ 4) / m.m2 ^ 2 - 3 end as excess_kurtosis
from m join vals v using (series) where v.value is not null
group by m.series, m.n, m.mean, m.median, m.min, m.max, m.m2""")


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def scenario_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of daily maximum temperature per scenario over all replicates."""
    days = ingest.scenario_days(spark, root).where(F.col("tmax").isNotNull())
    q = days.groupBy("scenario").agg(F.percentile_approx("tmax", DECILES, accuracy).alias("_q"))
    return q.select("scenario", F.posexplode("_q").alias("_i", "value")).select(
        "scenario", F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("_i") + 1).alias("q"), "value")


def robust_outliers(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Demand values beyond the median plus or minus five robust standard deviations per zone."""
    flagged = P.flag_robust_outliers(ingest.observed_demand_long(spark, root), ["zone"], "demand", k)
    return flagged.where("is_outlier").select("zone", "date", "demand", "p50", "rstd")


ROBUST_CTE = """bounds as (
    select zone, quantile_cont(demand, 0.05) as p5, quantile_cont(demand, 0.5) as p50, quantile_cont(demand, 0.95) as p95
    from demand_long group by zone),
rb as (select d.zone, b.p5, b.p50, b.p95, stddev_pop(least(greatest(d.demand, b.p5), b.p95)) as rstd
       from demand_long d join bounds b using (zone) group by all),
flagged as (select d.*, rb.p50, rb.rstd, abs(d.demand - rb.p50) > 5 * rb.rstd as is_outlier from demand_long d join rb using (zone))"""

ROBUST_OUTLIERS_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, ROBUST_CTE,
                                body="select zone, date, demand, p50, rstd from flagged where is_outlier")


def target_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """20 equal-width bins of each zone's non-outlier demand, plus a bin 0 row counting the outliers."""
    flagged = P.flag_robust_outliers(ingest.observed_demand_long(spark, root), ["zone"], "demand")
    inl = flagged.where(~F.col("is_outlier"))
    rng = inl.groupBy("zone").agg(F.min("demand").alias("_lo"), F.max("demand").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor(bins * (F.col("demand") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) + 1, F.lit(bins)))
    binned = inl.join(rng, "zone").withColumn("bin", b.cast("int"))
    hist = binned.groupBy("zone", "bin", "_lo", "_hi").count().select(
        "zone", "bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"), (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.col("count").cast("bigint"), F.lit(None).cast("double").alias("outlier_mean"))
    outl = flagged.where(F.col("is_outlier")).groupBy("zone").agg(F.count(F.lit(1)).alias("count"), F.avg("demand").alias("outlier_mean"))
    outl = outl.select("zone", F.lit(0).alias("bin"), F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"),
                       "count", "outlier_mean")
    return hist.unionByName(outl)


TARGET_HISTOGRAM_SQL = with_ctes(ZONES_CTE, DEMAND_LONG_CTE, ROBUST_CTE, """inl as (
    select f.zone, f.demand, min(f.demand) over (partition by f.zone) as lo, max(f.demand) over (partition by f.zone) as hi
    from flagged f where not is_outlier)""",
    """binned as (select zone, lo, hi, case when hi = lo then 1 else least(floor(20 * (demand - lo) / (hi - lo)) + 1, 20) end::int as bin
        from inl)""", body="""
select zone, bin, lo + (bin - 1) * (hi - lo) / 20 as bin_low, lo + bin * (hi - lo) / 20 as bin_high, count(*) as count,
       null::double as outlier_mean
from binned group by zone, bin, lo, hi
union all
select zone, 0, null, null, count(*), avg(demand) from flagged where is_outlier group by zone""")

CORRELATION_VARIABLES = ["demand", *DRIVERS]


def correlation_matrix(spark: SparkSession, root: str, zone: str = "Harbour Flats") -> DataFrame:
    """Pearson correlations among the weather drivers and one zone's demand, pairwise-complete rows."""
    d = ingest.observed_demand_long(spark, root).where(F.col("zone") == zone).select("date", "demand")
    joined = ingest.observed_weather_daily(spark, root).join(d, "date")
    pairs = [(a, b) for i, a in enumerate(CORRELATION_VARIABLES) for b in CORRELATION_VARIABLES[i:]]
    stats = joined.agg(*[P.pairwise_correlation(joined, [], a, b).alias(f"{a}__{b}") for a, b in pairs])
    entries = []
    for a, b in pairs:
        corr = P.correlation_from(F.col(f"{a}__{b}"))
        entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), corr.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), corr.alias("corr")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _corr_sql(a: str, b: str, src: str) -> str:
    both = f"{a} is not null and {b} is not null"
    return (f"select '{a}' as var_a, '{b}' as var_b, case when count(*) filter (where {both}) >= 2 "
            f"and var_samp({a}) filter (where {both}) > 0 and var_samp({b}) filter (where {both}) > 0 "
            f"then corr({a}, {b}) filter (where {both}) end as corr from {src}")


CORRELATION_MATRIX_SQL = with_ctes(ZONES_CTE, WEATHER_DAILY_CTE, DEMAND_LONG_CTE,
                                   "j as (select w.*, d.demand from weather_daily w join demand_long d on d.date = w.date and d.zone = 'Harbour Flats')",
                                   body=" union all ".join(_corr_sql(a, b, "j") for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES))


def gap_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing of each weather driver and its correlation with each zone's demand."""
    joined = ingest.observed_weather_daily(spark, root).join(ingest.observed_demand_long(spark, root), "date")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in DRIVERS:
        aggs.append(F.count_if(F.col(v).isNull()).alias(f"{v}__miss"))
        aggs.append(P.pairwise_correlation(joined, ["zone"], v, "demand").alias(f"{v}__c"))
    stats = joined.groupBy("zone").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(v).alias("variable"), (100.0 * F.col(f"{v}__miss") / F.col("_n")).alias("pct_missing"),
                                 P.correlation_from(F.col(f"{v}__c")).alias("corr")) for v in DRIVERS])
    return stats.select("zone", F.explode(entries).alias("e")).select("zone", "e.*")


GAP_CORRELATION_SQL = with_ctes(ZONES_CTE, WEATHER_DAILY_CTE, DEMAND_LONG_CTE,
                                "j as (select w.*, d.zone, d.demand from weather_daily w join demand_long d using (date))",
                                body=" union all ".join(
                                    f"select zone, '{v}' as variable, 100.0 * avg(({v} is null)::int) as pct_missing, "
                                    f"case when count(*) filter (where {v} is not null and demand is not null) >= 2 "
                                    f"and var_samp({v}) filter (where {v} is not null and demand is not null) > 0 "
                                    f"and var_samp(demand) filter (where {v} is not null and demand is not null) > 0 "
                                    f"then corr({v}, demand) filter (where {v} is not null and demand is not null) end as corr "
                                    f"from j group by zone" for v in DRIVERS))


def sample_rows(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` rows of the cleaned weather series chosen by a seeded hash of the date (partitioning-independent)."""
    w = ingest.observed_weather_daily(spark, root)
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.date_format("date", "yyyy-MM-dd")))
    return w.orderBy(key, "date").limit(n)


SAMPLE_ROWS_SQL = with_ctes(WEATHER_DAILY_CTE, body="""
select * from weather_daily order by md5('42|' || strftime(date, '%Y-%m-%d')), date limit 10""")
