"""Corpus preparation: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables)`` and works on all that the stage before kept. ``run``
writes each stage's result and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.boilerplate import remove_boilerplate
from aquaspark.llm.decontamination import benchmark_leaks
from aquaspark.llm.language import NO_LANGUAGE, fit_languages, predict_languages
from aquaspark.llm.packing import packed_documents
from aquaspark.llm.similarity import similar_groups
from aquaspark.llm.staging import free_name, staged


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the language that the text shows; documents without text or any letter go. Ids don't matter."""
    model = fit_languages(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if model is None:  # nothing to learn from, so only the letters decide
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "lang_pred")
    named = predict_languages(docs, model, docs.columns, (found, free_name(docs, "lang_score"))).where(F.col(found) != NO_LANGUAGE)
    return named.withColumn("lang", F.col(found)).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that many sites share; documents of which nothing is left go. A null text stays null."""
    cleaned = remove_boilerplate(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of every group of near-duplicate texts, the document with the least id stays.

    Of rows that share both doc_id and text one stays. Rows without doc_id all stay, as no group can name them.
    """
    named = docs.where("doc_id is not null")
    firsts = similar_groups(named).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(firsts, "doc_id", "left_semi").select(*docs.columns)
    repeated = staged(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).unionByName(docs.where("doc_id is null"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go; rows without doc_id are not looked up and stay."""
    leaked = benchmark_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every remaining document in the training sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("shared lines", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
