"""The corpus pipeline over small built tables. Texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, score string, lang_pred int"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioumnrstl", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    leaked = prose(777, 60)
    rows = [(i, f"{prose(i)}\nSubscribe to our newsletter", "en", f"s{i}") for i in range(20)]
    rows += [(30, rows[3][1], "en", "s1"), (31, rows[3][1] + " more", "en", "s2"), (4, rows[4][1], "en", "s4"), (40, f"{prose(40)} {leaked} {prose(41)}", "en", "s1"),
             (50, None, None, None), (51, "12345 ½", "en", "s1"), (52, "", "en", "s1"), (None, prose(60), "en", "s1")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, 9, "kept", 7) for r in rows], DOCUMENTS).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def test_every_stage_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), DOCUMENTS)
        left[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect())
    whole = [-1, *range(20), 30, 31, 40]
    assert left["language"] == sorted([*whole, 4]) == left["shared lines"]
    assert left["near duplicates"] == [-1, *range(20), 40] and left["benchmark leaks"] == [-1, *range(20)]
    assert sum("newsletter" in r.text for r in docs.collect()) == 1


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {None, *range(20)}


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
