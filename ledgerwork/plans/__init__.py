"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

Module-level ``*_SQL`` constants state the same results in plain SQL over the
source tables (DuckDB dialect); the test suite compares the jobs with them.
"""
