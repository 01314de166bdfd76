"""Removing lines that many sites share, such as licence notes and navigation.

How many distinct sites hold a line comes from HyperLogLog sketches, one per line hash, which
merge before and after the shuffle. Lines whose estimate lies near the threshold get an exact
distinct count, so the sketch's error never decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.staging import free_name, staged

#: A line on at least so many distinct sites is boilerplate.
SITES = 10
#: Sketches of 2**12 registers err by 1.6 %; five times that is counted exactly.
SKETCH_BITS = 12
NEAR = 0.08


def _lines(text):
    return F.split(text, "\n")


def spread_lines(marks: DataFrame, sites: int = SITES) -> DataFrame:
    """(line, first) for each line hash of ``marks(row, place, line, site)`` on ``sites`` sites or more.

    ``first`` is the line's least (doc_id, row, place).
    """
    # written, so that the few shared lines are broadcast while they are small and no task gets all marks of a common one
    often = staged(marks.groupBy("line").count().where(F.col("count") >= sites).select("line"), "frequent-lines")
    held = marks.join(often, "line")
    sketched = held.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"),
                                        F.min(F.struct("doc_id", "row", "place")).alias("first"))
    sketched = staged(sketched.where(F.col("about") >= sites * (1 - NEAR)), "line-spread")
    near = sketched.where(F.col("about") <= sites * (1 + NEAR)).select("line")
    exact = (marks.join(near, "line").select("line", "site").distinct().groupBy("line").count()
                  .where(F.col("count") >= sites).select("line"))
    sure = sketched.where(F.col("about") > sites * (1 + NEAR)).select("line")
    return sketched.select("line", "first").join(sure.unionAll(exact), "line")


def remove_boilerplate(documents: DataFrame, sites: int = SITES) -> DataFrame:
    """All rows and columns of ``documents(doc_id, text, source, ...)`` with boilerplate lines taken out of ``text``, and ``removed_lines``.

    Lines are compared without white space at their ends; blank lines stay. Each boilerplate line
    stays where it comes first (by doc_id), so the corpus keeps one copy. Rows without a source count
    as one site. Null texts stay null; equal rows are treated alike; an empty table gives an empty result.
    A column named ``removed_lines`` is replaced.
    """
    row = F.xxhash64("doc_id", "text")
    marks = documents.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"),
        F.posexplode(_lines(F.col("text"))).alias("place", "words"))
    marks = (marks.withColumn("words", F.regexp_replace("words", r"^\s+|\s+$", ""))
                  .where("words != ''")
                  .select("doc_id", "row", "site", "place", F.xxhash64("words").alias("line")))
    marks = staged(marks, "lines")
    gone_row, gone_places = free_name(documents, "gone_row"), free_name(documents, "gone_places")
    gone = (marks.join(staged(spread_lines(marks, sites), "shared-lines"), "line")
                 .where(~F.struct("doc_id", "row", "place").eqNullSafe(F.col("first")))
                 .groupBy("row").agg(F.collect_set("place").alias(gone_places)).withColumnRenamed("row", gone_row))
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone_places)
    return (documents.join(gone, row == F.col(gone_row), "left")
            .withColumn("removed_lines", F.coalesce(F.size(gone_places), F.lit(0)))
            .withColumn("text", F.when(F.col(gone_places).isNull(), F.col("text"))
                        .otherwise(F.array_join(F.transform(kept, lambda i: lines[i]), "\n")))
            .drop(gone_row, gone_places))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that ten sites or more share."""
    return remove_boilerplate(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "source", "text", "removed_lines")
