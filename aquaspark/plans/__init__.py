"""End-to-end jobs. Each job takes a session and the folder holding the input tables.

Jobs whose result can be stated in SQL carry that statement as a ``*_SQL`` constant beside the
job; it is written for DuckDB over the same tables registered as views under their names, and
the test suite compares the two.
"""
