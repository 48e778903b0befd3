"""Streaming jobs over incoming Parquet files.

Results match a batch run over all rows, regardless of arrival order, batch boundaries or restarts.
A watermark would change results by dropping late rows, and without one Spark's state store would
grow unbounded and shuffle all duplicates of a row to one task. Jobs therefore keep their state in
tables, mostly partitioned by day, and pre-aggregate each micro-batch before the shuffle.
"""
