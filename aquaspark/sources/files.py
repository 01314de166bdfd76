"""Delivered files on any storage that Spark reads: daily weather tables and scenario files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.functions.dates import parse_mixed_date
from aquaspark.session import written

BROKEN = "_broken_line"


def delivered(spark: SparkSession, path: str) -> DataFrame:
    """(file) for every file in a folder, also for those without a readable line; no content is read."""
    return spark.read.format("binaryFile").load(path).select(F.substring_index("path", "/", -1).alias("file"))


def read_daily_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lines of headered CSV files of ``schema``, with their ``file`` and a ``reason`` where a line can't be used.

    Reasons: ``fields`` (too few or many, or text where a number belongs; the line is kept in ``line``)
    and ``date`` (``date_text`` is no date). Empty fields and NaN are allowed. Files whose header has
    other columns are refused.
    """
    whole = T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])
    # all columns are read, as Spark only finds broken lines among the columns that it parses
    rows = written(spark.read.csv(path, schema=whole, header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)
                   .select("*", F.col("_metadata.file_name").alias("file")), "csv-lines")
    reason = F.when(F.col(BROKEN).isNotNull(), "fields").when(parse_mixed_date("date_text").isNull(), "date")
    return rows.withColumn("reason", reason).withColumnRenamed(BROKEN, "line")


def read_scenario_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, line, received_at) of every line of the text files in a folder.

    A large file is read in blocks by many tasks. Each block numbers its own lines, and the counts of
    the blocks before it, one small row each, give their place in the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = written(lines, "text-lines")
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = written(lines.groupBy("source_file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                          .select("source_file", "block", "first", F.coalesce(before, F.lit(0)).alias("before")), "text-blocks")
    return lines.join(blocks, ["source_file", "block"]).select(
        "source_file", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line", "received_at")
