"""Climate-scenario files stored as raw text lines.

Each ``source_file`` is one file: lines 1-6 are notes, lines 7-50 name the 44 value columns
(first comma field, trimmed), and later lines are data ``replicate,day_of_year,year,<44 values>``.
Column order differs between files, so each file's own preamble is its schema. The preamble is
reduced to one small row per file (the positions of the needed columns) and joined to the data
lines by file; the data lines themselves are never exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.functions.dates import date_from_year_doy
from aquaspark.functions.names import scenario_column_to_plain
from aquaspark.session import written

PREAMBLE_FIRST, PREAMBLE_LAST = 7, 50
N_VALUES = PREAMBLE_LAST - PREAMBLE_FIRST + 1
N_FIELDS = 3 + N_VALUES
# Header names in the scenario files for the weather drivers, and the unit divisors of the raw values.
DRIVER_HEADERS = {
    "aquifer": "Aquifer Recharge 12.",
    "pe": "Potential Evaporatio",
    "tmax": "Max temp",
    "sun": "SunshineHrs",
    "wvrain": "WVRain",
    "kerburnrain": "KelburnRain",
}
UNIT_DIVISORS = {"aquifer": 5.0, "wvrain": 21.0}
# Layout rows (under 3 kB each) are sent to every task up to this many files; beyond it the join is salted.
BROADCAST_FILES = 10_000
FILE_SALTS = 32
# Lines per task once rows are clustered by series: about seven series of 20 years, so that a task stays small after the fan-out to zones.
LINES_PER_TASK = 50_000
INTEGER = r"^[+-]?[0-9]+$"


def scenario_name(source_file: Column) -> Column:
    """The scenario is the file's base name up to its first dot."""
    return F.substring_index(source_file, ".", 1)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); a line delivered twice is an exact copy."""
    return lines.dropDuplicates(["source_file", "line_no"])


def preamble(lines: DataFrame) -> DataFrame:
    """(source_file, position 1..44, name) from the header lines (deduplicated; they are few)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    header = lines.where(F.col("line_no").between(PREAMBLE_FIRST, PREAMBLE_LAST)).dropDuplicates(["source_file", "line_no"])
    return header.select(
        "source_file",
        (F.col("line_no") - (PREAMBLE_FIRST - 1)).cast("int").alias("position"),
        F.trim(F.substring_index(text, ",", 1)).alias("name"),
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """One small row per file: position of each driver column and the PCD (zone baseline) columns."""
    header = preamble(lines)
    driver_pos = [F.min(F.when(F.col("name") == h, F.col("position"))).alias(f"{k}_pos") for k, h in DRIVER_HEADERS.items()]
    pcd = F.collect_list(F.when(F.col("name").startswith("PCD_"), F.struct(
        scenario_column_to_plain(F.col("name")).alias("plain"), F.col("position").alias("position"))))
    return header.groupBy("source_file").agg(*driver_pos, pcd.alias("pcd"))


def join_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """``rows`` with their file's layout; rows of files without a preamble are left out.

    Few layouts are broadcast, so data lines stay where they were read; otherwise each file's
    lines are spread over several join keys, so that no task takes a large file alone.
    """
    if layouts.count() <= BROADCAST_FILES:
        return rows.join(F.broadcast(layouts), "source_file")
    spread = layouts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(FILE_SALTS - 1))))
    return rows.withColumn("_salt", F.pmod("line_no", F.lit(FILE_SALTS)).cast("int")).join(spread, ["source_file", "_salt"]).drop("_salt")


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as a column that is evaluated once per row, however many later expressions and filters use it.

    It also gets a generated method of its own: Java never compiles methods above 8,000 bytes, which then run many times slower.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def line_text() -> Column:
    """The line without its carriage return."""
    return F.when(F.contains("line", F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))


def classify_data_lines(lines: DataFrame, values: bool = True) -> DataFrame:
    """Data lines with their fields and a rejection ``reason`` (NULL when accepted); blank lines dropped.

    Without ``values`` only the three leading fields are split off, and the others are counted by their commas.
    """
    data = lines.where((F.col("line_no") > PREAMBLE_LAST) & F.col("line").rlike(r"\S"))
    if values:
        staged, n_fields = computed(data, "fields", F.split(line_text(), ",", -1)), F.size("fields")
    else:
        staged = computed(data, "fields", F.split(line_text(), ",", 4))
        n_fields = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(","), F.lit(""))) + 1
    head = [F.trim(F.get("fields", F.lit(i))) for i in range(3)]
    staged = computed(staged, "_head", F.struct(*[F.when(h.rlike(INTEGER), h.try_cast("int")).alias(name)
                                                  for name, h in zip(("replicate", "day_of_year", "year"), head)]))
    replicate, doy, year = (F.col(f"_head.{name}") for name in ("replicate", "day_of_year", "year"))
    ints_ok = replicate.isNotNull() & doy.isNotNull() & year.isNotNull()
    staged = computed(staged, "date", F.when(ints_ok, date_from_year_doy(year, doy)))
    reason = (
        F.when(n_fields != N_FIELDS, F.lit("field_count"))
        .when(~ints_ok, F.lit("not_integer"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    return staged.withColumns({
        "reason": reason,
        "replicate": F.when(ints_ok, replicate),
        "day_of_year": F.when(ints_ok, doy),
        "year": F.when(ints_ok, year),
    }).drop("_head")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines that cannot be read, one row per (source_file, line_no)."""
    rejected = classify_data_lines(lines).where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(["source_file", "line_no"]).select("source_file", "line_no", "reason", "line")


def values_at(positions: list[Column]) -> Column:
    """Numeric values of data fields by preamble position; NULL where there is no number, NaN for 'nan'.

    The array is converted as a whole: no lambda, which Spark would interpret for every line, and no code for each field.
    """
    return F.array(*[F.get(F.col("fields"), p + 2) for p in positions]).try_cast("array<double>")


def known(value: Column) -> Column:
    """``value``, or NULL when it is NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parsed_days(lines: DataFrame, cluster_by_series: bool = True, baselines: bool = True, values: bool = True) -> DataFrame:
    """Accepted data lines as typed rows, one per (scenario, replicate, date).

    Each file's small layout row is joined to its data lines; the driver values and a ``baselines`` map (zone plain
    name -> value, which may be NaN) are read by position. Re-emitted copies of a line carry the same values; when a key appears more than
    once the latest delivery (then the highest line number) is kept. With ``cluster_by_series``
    the rows are hash-partitioned by (scenario, replicate) before the de-duplication, so the
    per-series windows downstream need no further exchange. Without ``baselines`` their ten columns aren't read.
    Without ``values`` the rows are the keys alone, for which no line is split into all its fields.
    """
    ok = classify_data_lines(lines, values).where(F.col("reason").isNull())
    layouts = written(file_layouts(lines), "file-layouts")
    rows = join_layouts(ok, layouts)
    if not values:
        keys = rows.select(scenario_name(F.col("source_file")).alias("scenario"), "replicate", "date")
        return (keys.repartition("scenario", "replicate") if cluster_by_series else keys).distinct()
    positions = [F.col(f"{k}_pos") for k in DRIVER_HEADERS]
    if baselines:
        most = layouts.agg(F.max(F.size("pcd"))).first()[0] or 0
        positions += [F.get("pcd", F.lit(i))["position"] for i in range(most)]
    rows = computed(rows, "_values", values_at(positions))
    measures = []
    for i, k in enumerate(DRIVER_HEADERS):
        v = known(F.get("_values", F.lit(i)))
        measures.append((v / UNIT_DIVISORS[k] if k in UNIT_DIVISORS else v).alias(k))
    if baselines:
        measures.append(F.map_from_arrays("pcd.plain", F.slice("_values", F.lit(len(DRIVER_HEADERS) + 1), F.size("pcd"))).alias("baselines"))
    typed = rows.select(scenario_name(F.col("source_file")).alias("scenario"), "replicate", "date", "day_of_year", "year",
                        "received_at", "line_no", *measures)
    if cluster_by_series:
        spark = lines.sparkSession
        typed = typed.repartition(max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK)), "scenario", "replicate") \
            if baselines else typed.repartition("scenario", "replicate")
    payload = ["day_of_year", "year", *DRIVER_HEADERS, *(["baselines"] if baselines else [])]
    latest = F.max_by(F.struct(*payload), F.struct("received_at", "line_no"))
    return typed.groupBy("scenario", "replicate", "date").agg(latest.alias("_v")).select(
        "scenario", "replicate", "date", *[F.col(f"_v.{c}").alias(c) for c in payload])


def scenario_days(lines: DataFrame, values: bool = True) -> DataFrame:
    """Typed daily rows per (scenario, replicate, date) with the six weather drivers; without ``values`` the keys alone."""
    if not values:
        return parsed_days(lines, values=False)
    return parsed_days(lines, baselines=False).select("scenario", F.col("replicate").cast("int"), "date", F.col("day_of_year").cast("int"),
                                     F.col("year").cast("int"), *DRIVER_HEADERS)


def scenario_baselines_long(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's baseline estimate per scenario day from the file's PCD columns, matched by exact name."""
    long = parsed_days(lines).select("scenario", "replicate", "date", F.explode("baselines").alias("plain", "stat"))
    return long.join(zones.select("zone", "plain"), "plain").select("scenario", "replicate", "date", "zone", known(F.col("stat")).alias("stat"))
