"""Loading of delivered files on small made-up files: every line is checked once and accounted for."""

from __future__ import annotations

from aquaspark.plans import deliveries
from aquaspark.sources import scenarios, weather


def test_lines_are_checked_once(spark, tmp_path, monkeypatch):
    columns = ["date_text", "day_of_year", *weather.DRIVERS, "soil_moisture"]
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "w.csv").write_text("\n".join([",".join(columns), "01/02/2020,32" + ",1.5" * 7, "02/02/2020,33", "soon,34" + ",1" * 7]) + "\n")
    names = [*scenarios.DRIVER_HEADERS.values(), *[f"other {i}" for i in range(scenarios.N_VALUES - 6)]]
    day = "1,{},2040" + ",2.5" * scenarios.N_VALUES
    lines = ["note"] * 6 + names + [day.format(1), day.format(2), day.format(400), "1,3,2040", ""]
    (tmp_path / "scenarios").mkdir()
    (tmp_path / "scenarios" / "s.csv").write_text("\n".join(lines) + "\n")

    kept = {}
    write = deliveries.written
    monkeypatch.setattr(deliveries, "written", lambda frame, job: kept.setdefault(job, write(frame, job)))
    schema = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(columns, ["string", "int", *["double"] * 7]))).schema
    report, out = deliveries.load_files(spark, str(tmp_path / "weather"), str(tmp_path / "scenarios"), schema)
    assert {(r.kind, r.n_lines, r.n_loaded, r.n_rejected, str(r.first_date), str(r.last_date)) for r in report.collect()} == {
        ("weather", 3, 1, 2, "2020-02-01", "2020-02-01"), ("scenario", 4, 2, 2, "2040-01-01", "2040-01-02")}
    rejects = {(r.kind, r.file, r.reason, r.line) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {("weather", "w.csv", "fields", "02/02/2020,33"), ("weather", "w.csv", "date", "soon"),
                       ("scenario", "s.csv", "bad_date", day.format(400)), ("scenario", "s.csv", "field_count", "1,3,2040")}
    (checked,) = kept.values()
    assert checked.where("reason is null and line is not null").count() == 0 and checked.count() == 7
