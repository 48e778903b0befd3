"""Scoring jobs, from single-day scoring to incrementally maintained score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.functions.addresses import LEGACY_RANGES
from tagloom.functions.days import checked_day
from tagloom.functions.documents import DEFAULT_SCORE_KEY
from tagloom.functions.tokens import render_tag_points
from tagloom.jobs import exports, scoring
from tagloom.jobs.daily import run_day
from tagloom.operators.score_lookups import replay_scores
from tagloom.operators.scoring import HIGH_SCORE, Eligibility
from tagloom.plans import REPORT_DAY, WEEK_START
from tagloom.scratch import scratch_path
from tagloom.sinks.folder_index import FolderIndex
from tagloom.sources.tables import InputTables


def ip_scores(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Score each public IP with at least five tokens on ``day``, including per-tag points."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "scores")
    scores = scoring.score_day(tables.tags(), tables.scorecard(), output, day)
    return scores.withColumn("tag_points", render_tag_points("tag_points"))


def ip_scores_legacy(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Score a day for legacy consumers, whose only excluded range is 10/8 minus its endpoints."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "scores")
    legacy_eligibility = Eligibility(excluded=LEGACY_RANGES)
    scores = scoring.score_day(
        tables.tags(), tables.scorecard(), output, day, legacy_eligibility
    )
    return scores.drop("tag_points")


def ip_scores_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = WEEK_START,
    last_day: str = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Score IPs on all their tokens in a date range, to detect slow tag accumulation."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "period-scores")
    return scoring.score_period(
        tables.tags(), tables.scorecard(), output, first_day, last_day
    )


def score_documents(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    score_key: str = DEFAULT_SCORE_KEY,
    output: str | None = None,
) -> DataFrame:
    """Write a day's scores as flat documents in JSON Lines format and read them back."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "documents")
    return scoring.write_score_documents(
        tables.tags(), tables.scorecard(), output, day, score_key
    )


def ip_scores_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing partitions of the day-partitioned score table and return all scores."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "daily-scores")
    return scoring.backfill_scores(tables.tags(), tables.scorecard(), output)


def late_row_rescore(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Score rows loaded before ``day``, then merge late-arriving rows and report the changes."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "merged-scores")
    feed = tables.tag_feed()
    scorecard = tables.scorecard()
    is_before_cutoff = col("loaded_at") < lit(checked_day(day)).cast("timestamp_ntz")
    scoring.merge_tag_load(feed.filter(is_before_cutoff), scorecard, output)
    return scoring.merge_tag_load(feed.filter(~is_before_cutoff), scorecard, output)


def latest_score_upsert(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Load the history before ``day``, then upsert the rest, keeping one current row per IP."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "latest-scores")
    tags = tables.tags()
    scorecard = tables.scorecard()
    is_history = col("dt") < checked_day(day)
    scoring.merge_latest_scores(tags.filter(is_history), scorecard, output)
    return scoring.merge_latest_scores(tags.filter(~is_history), scorecard, output)


def daily_run(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Score a day, mine its rules, publish to a folder-backed index and return output counts."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "daily-run")
    index = FolderIndex(spark, f"{output}/index")
    return run_day(tables.tags(), tables.scorecard(), output, index, day)


def blocklist_export(
    spark: SparkSession,
    data_dir: str,
    first_day: str = WEEK_START,
    last_day: str = REPORT_DAY,
    min_score: int = HIGH_SCORE,
    output: str | None = None,
) -> DataFrame:
    """Export a minimal CIDR blocklist of a period's high-scoring IPs, omitting excluded ranges."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "blocklist")
    inputs = tables.tags(), tables.scorecard(), tables.address_ranges()
    return exports.write_blocklist(*inputs, output, first_day, last_day, min_score)


def note_score_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each queued sensor note with its IP's score as of the day it was seen, for ranking."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "notes")
    inputs = tables.index_records(), tables.tags(), tables.scorecard()
    return exports.write_scored_notes(*inputs, output).drop("doc")


def verdict_score_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each verdict's point-in-time score, to backtest the scorecard without leakage."""
    tables = InputTables(spark, data_dir)
    return replay_scores(tables.verdicts(), tables.tag_feed(), tables.scorecard())
