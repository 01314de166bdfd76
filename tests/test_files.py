"""Reading of delivered files: broken lines are set aside, and line numbers hold when a file is read in blocks."""

from __future__ import annotations

import pytest

from aquaspark.sources.files import delivered, read_daily_csv, read_scenario_lines

SCHEMA = "date_text string, day_of_year int, tmax double, sun double"


def test_broken_lines_are_kept_with_their_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date_text,day_of_year,tmax,sun\n01/02/2020,32,1.5,\n2020-02-02 ,33,NaN,2\n03/02/2020,34\n\nsoon,35,1,1\n05/02/2020,36,warm,1\n")
    (tmp_path / "b.csv").write_text("date_text,day_of_year,tmax,sun\n")
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = read_daily_csv(spark, str(tmp_path), schema).collect()
    assert sorted((r.date_text.strip(), r.reason, r.line) for r in rows) == [
        ("01/02/2020", None, None), ("03/02/2020", "fields", "03/02/2020,34"), ("05/02/2020", "fields", "05/02/2020,36,warm,1"),
        ("2020-02-02", None, None), ("soon", "date", None)]
    assert {r.file for r in delivered(spark, str(tmp_path)).collect()} == {"a.csv", "b.csv"}


def test_files_with_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date_text,day_of_year,sun,tmax\n01/02/2020,32,1.5,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_daily_csv(spark, str(tmp_path), spark.createDataFrame([], SCHEMA).schema).collect()


def test_line_numbers_hold_across_blocks(spark, tmp_path):
    for name, n in (("x.csv", 900), ("y.csv", 40)):
        (tmp_path / name).write_bytes(b"".join(b"\n" if i % 10 == 0 else b"line %d\r\n" % i for i in range(1, n + 1)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        frame = read_scenario_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    rows = frame.collect()
    assert len(rows) == 940 and all(r.line == ("" if r.line_no % 10 == 0 else f"line {r.line_no}\r") for r in rows)
