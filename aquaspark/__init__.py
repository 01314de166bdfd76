"""Spark-native analytics for weather-driven daily water demand across supply zones.

Subpackages:
    sources    readers that turn raw tables (weather extracts, demand, scenario lines) into typed long frames
    functions  column expressions: date parsing, calendar parts, zone spellings, response curves
    operators  DataFrame -> DataFrame building blocks: series windows, joins, reports, diagnostics, profiling
    models     grouped fitting of per-zone learners with pandas/NumPy inside Spark tasks
    plans      end-to-end jobs that read a table folder and return a result DataFrame
    streaming  Structured Streaming variants of the ingest and forecast jobs
"""

__version__ = "0.1.0"
