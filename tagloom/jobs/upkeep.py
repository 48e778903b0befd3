"""Table maintenance jobs: validation, compaction, history and summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tagloom.operators.history import tag_intervals
from tagloom.operators.index_queue import with_index_status
from tagloom.operators.quality import deduplicate_tag_rows, with_quarantine_reason
from tagloom.operators.sketches import reach_between, reach_summaries
from tagloom.scratch import materialize
from tagloom.sinks.output_table import OutputTable

_log = logging.getLogger(__name__)


def validate_tags(tag_feed: DataFrame, output: str) -> DataFrame:
    """Split tag rows into a date-partitioned ``clean`` table and a ``quarantine`` table.

    Writes row counts per quarantine reason to ``report`` and returns the quarantined rows.
    """
    spark = tag_feed.sparkSession
    validated = with_quarantine_reason(tag_feed)
    is_valid = col("reason").isNull()
    OutputTable(spark, f"{output}/clean", "dt").replace(
        validated.filter(is_valid).drop("reason")
    )
    quarantined = OutputTable(spark, f"{output}/quarantine").replace(
        validated.filter(~is_valid)
    )
    counts = quarantined.groupBy("reason").agg(count("*").alias("n_rows"))
    report = OutputTable(spark, f"{output}/report", file_format="json").replace(counts)
    _log.info("quarantined rows by reason: %s", dict(report.collect()))
    return quarantined


def validate_records(records: DataFrame, output: str) -> DataFrame:
    """Split queued documents into ``accepted`` and ``quarantine`` using the search index's rules.

    Returns every record with its ``status``.
    """
    spark = records.sparkSession
    validated = materialize(with_index_status(records))
    is_valid = col("status") == "ok"
    accepted = OutputTable(spark, f"{output}/accepted").replace(
        validated.filter(is_valid).drop("status")
    )
    quarantined = OutputTable(spark, f"{output}/quarantine").replace(
        validated.filter(~is_valid)
    )
    return accepted.withColumn("status", lit("ok")).unionByName(quarantined)


def compact_tags(tag_feed: DataFrame, output: str) -> DataFrame:
    """Write a deduplicated copy of the tag table, with an occurrence count for each row."""
    return OutputTable(tag_feed.sparkSession, output).replace(
        deduplicate_tag_rows(tag_feed)
    )


def write_tag_history(tags: DataFrame, output: str) -> DataFrame:
    """Write the date intervals during which each address had each tag."""
    return OutputTable(tags.sparkSession, output).replace(tag_intervals(tags))


def write_reach_summaries(tags: DataFrame, output: str) -> DataFrame:
    """Write a mergeable sketch of addresses per tag and day, overwriting the days in the input.

    Returns all stored sketches, which can be merged to query any date range.
    """
    table = OutputTable(tags.sparkSession, output, "dt")
    table.replace(reach_summaries(tags), partitions=[])
    return table.read()


def estimate_reach(
    spark: SparkSession, summaries: str, first_day: str, last_day: str
) -> DataFrame:
    """Estimate each tag's distinct address count over a date range, using only stored sketches."""
    return reach_between(
        OutputTable(spark, summaries, "dt").read(), first_day, last_day
    )


def list_output_folders(spark: SparkSession, output: str) -> DataFrame:
    """List an output table's current folders and the unused ones that can be deleted."""
    table = OutputTable.open(spark, output)
    folders = [(path, "current") for path in table.folders()]
    folders += [(path, "unused") for path in table.unused_folders()]
    return spark.createDataFrame(folders, "folder string, state string")
