"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.scratch import scratch_path
from tagloom.sources.tables import InputTables
from tagloom.streaming.feed import AddressSessions, TagDeduplicator, HourlyTagCounts
from tagloom.streaming.index_copy import IndexCopy
from tagloom.streaming.rules import IncrementalRules
from tagloom.streaming.scores import ClosedDayPublisher, IncrementalScores, ScoreAlerts


def stream_ip_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each IP's daily score as tag rows arrive."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "running-scores")
    job = IncrementalScores(spark, output, tables.scorecard())
    return job.run_to_end(tables.path("profile_tag_ip"))


def stream_closed_day_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each day's final scores after a one-day grace period and quarantine late rows."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "closed-days")
    job = ClosedDayPublisher(spark, output, tables.scorecard())
    return job.run_to_end(tables.path("profile_tag_ip"))


def stream_score_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per IP and day, when its score first reaches the threshold."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "alerts")
    return ScoreAlerts(spark, output, tables.scorecard()).run_to_end(
        tables.path("profile_tag_ip")
    )


def stream_tag_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once stream into a day-partitioned tag table."""
    job = TagDeduplicator(spark, output or scratch_path(spark, "distinct-tags"))
    return job.run_to_end(InputTables(spark, data_dir).path("profile_tag_ip"))


def stream_tag_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor feed health with hourly counts of rows, distinct IPs and late rows per tag."""
    job = HourlyTagCounts(spark, output or scratch_path(spark, "hourly-counts"))
    return job.run_to_end(InputTables(spark, data_dir).path("profile_tag_ip"))


def stream_address_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each IP's rows by arrival time, using a 30-minute inactivity gap."""
    job = AddressSessions(spark, output or scratch_path(spark, "sessions"))
    return job.run_to_end(InputTables(spark, data_dir).path("profile_tag_ip"))


def stream_association_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the strong association rules as IP-tag pairs arrive."""
    job = IncrementalRules(spark, output or scratch_path(spark, "running-rules"))
    return job.run_to_end(InputTables(spark, data_dir).path("entity_tags"))


def stream_index_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into a copy of the search index, handling duplicate and out-of-order versions."""
    job = IndexCopy(spark, output or scratch_path(spark, "index-copy"))
    return job.run_to_end(InputTables(spark, data_dir).path("index_records"))
