"""Edge cases on small built rows: constant series, odd scenario lines and a one-off holiday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aquaspark.functions.calendar import is_holiday, with_holidays
from aquaspark.operators.diagnostics import autocovariances
from aquaspark.sources import scenarios
from aquaspark.sources.scenarios import N_FIELDS, classify_data_lines


def test_constant_series_has_no_variance(spark):
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), 0.1) for i in range(997)]
    found = autocovariances(spark.createDataFrame(rows, "k string, date date, x double"), ["k"], "x", 3).first()
    assert found.g[0] == 0.0


def test_blank_and_long_numbered_lines(spark):
    tail = "," * (N_FIELDS - 3)
    rows = [("f", 60, "\t", None), ("f", 61, f"2000000001,1,2040{tail}", None), ("f", 62, f"0000000000007,1,2040{tail}", None), ("f", 63, f"99999999999,1,2040{tail}", None)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string, received_at timestamp")
    found = {r.line_no: (r.reason, r.replicate) for r in classify_data_lines(lines).collect()}
    assert found == {61: (None, 2000000001), 62: (None, 7), 63: ("not_integer", None)}


def test_memorial_day_of_2022(spark):
    days = spark.sql("select explode(array(date'2022-09-26', date'2021-09-26')) as d")
    assert [r[0] for r in days.select(is_holiday(F.col("d"))).collect()] == [1, 0]


def test_holidays_of_days_follow_the_rules(spark):
    days = spark.sql("select explode(sequence(date'2010-01-01', date'2030-12-31')) as date union all select null")
    found = with_holidays(days).select("is_holiday", is_holiday("date").alias("rule"))
    assert found.count() == days.count() and found.where("not (is_holiday <=> rule)").count() == 0


def test_lines_are_split_once(spark, capsys):
    """The checks of a line share one split of its text; a split per check made parsing take most of the time."""
    lines = spark.createDataFrame([("a.csv", 51, "1,1,2040", None)], "source_file string, line_no bigint, line string, received_at timestamp")
    classify_data_lines(lines).where("reason is null").select("replicate", "date").explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_series_are_dealt_over_more_tasks_as_lines_grow(spark, tables, monkeypatch):
    monkeypatch.setattr(scenarios, "LINES_PER_TASK", 100)
    lines = spark.read.parquet(f"{tables}/scenario_lines.parquet")
    assert scenarios.parsed_days(lines).rdd.getNumPartitions() == max(8, -(-lines.count() // 100))


def test_keys_of_days_need_no_full_split(spark, tables, capsys):
    lines = spark.read.parquet(f"{tables}/scenario_lines.parquet")
    keys, days = scenarios.scenario_days(lines, values=False), scenarios.scenario_days(lines).select("scenario", "replicate", "date")
    assert keys.count() == days.count() > 0 and keys.exceptAll(days).count() == 0
    capsys.readouterr()
    keys.explain()
    plan = capsys.readouterr().out
    assert "split(" in plan and ",, -1)" not in plan
