"""Predefined queries over a directory of the standard input tables.

Each query takes ``(spark, data_dir)`` plus optional dates and thresholds. Queries that write data
accept an ``output`` path, which defaults to a new directory under Spark's checkpoint directory.
Each module has a matching ``*_sql`` module with equivalent DuckDB queries for the tests.
"""

# Default dates for the standard reports.
REPORT_DAY = "2020-06-07"
PREVIOUS_DAY = "2020-06-06"
WEEK_START = "2020-06-01"
