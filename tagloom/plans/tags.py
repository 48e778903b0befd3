"""Tag table queries: storage, data quality checks, profiles and day-over-day changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs import upkeep
from tagloom.operators import history, linkage, profiles, quality, segments, sketches
from tagloom.operators.slices import between_days, on_day
from tagloom.plans import PREVIOUS_DAY, REPORT_DAY, WEEK_START
from tagloom.scratch import scratch_path
from tagloom.sources import catalog
from tagloom.sources.tables import InputTables

CATALOG_TABLE = "tagloom.profile_tag_ip"


def scan_tag_table(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    table: str = CATALOG_TABLE,
    output: str | None = None,
) -> DataFrame:
    """Save the tags as a day-partitioned catalog table, then read one day back by table name."""
    output = output or scratch_path(spark, "catalog")
    catalog.store_tag_table(InputTables(spark, data_dir).tags(), table, output)
    return on_day(catalog.read_tag_table(spark, table), day)


def distinct_tag_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the tag table, with an occurrence count for each row."""
    output = output or scratch_path(spark, "compacted")
    return upkeep.compact_tags(InputTables(spark, data_dir).tag_feed(), output)


def tag_row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that would break or distort scoring, each with a rejection reason."""
    output = output or scratch_path(spark, "validated")
    return upkeep.validate_tags(InputTables(spark, data_dir).tag_feed(), output)


def address_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each IP as invalid, private or public, and compare with the legacy filter."""
    return quality.address_classes(InputTables(spark, data_dir).tags())


def tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose score is inflated by multiple levels or weights in one tag family."""
    return quality.find_tag_conflicts(InputTables(spark, data_dir).tags())


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's cumulative completeness by arrival delay, to help choose a grace period."""
    return quality.feed_completeness(InputTables(spark, data_dir).tag_feed())


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter IPs and tags in each day's feed, using bounded memory."""
    return sketches.heavy_hitters(
        InputTables(spark, data_dir).tags(), min_share=min_share
    )


def approx_tag_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each tag's distinct IP count per day and trailing week from stored sketches."""
    output = output or scratch_path(spark, "reach")
    summaries_df = upkeep.write_reach_summaries(
        InputTables(spark, data_dir).tags(), output
    )
    return sketches.trailing_reach(summaries_df)


def tag_profile_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = WEEK_START,
    last_day: str = REPORT_DAY,
) -> DataFrame:
    """Return each entity's token set over a date range, regardless of scoring eligibility."""
    return profiles.tag_profiles(
        between_days(InputTables(spark, data_dir).tags(), first_day, last_day)
    )


def tag_weight_lists(
    spark: SparkSession, data_dir: str, day: str = WEEK_START, as_runs: bool = False
) -> DataFrame:
    """Return each IP's tags and weights for a day as parallel arrays, including duplicates.

    ``as_runs`` run-length encodes duplicates, for feeds where a hot IP would not fit in one row.
    """
    aggregate_fn = profiles.tag_weight_runs if as_runs else profiles.tag_weight_lists
    return aggregate_fn(on_day(InputTables(spark, data_dir).tags(), day))


def explode_profile(
    spark: SparkSession, data_dir: str, day: str = PREVIOUS_DAY
) -> DataFrame:
    """Explode a day's profiles to one row per token, decoded into tag and weight as in scoring."""
    tags_df = on_day(InputTables(spark, data_dir).tags(), day)
    return profiles.explode_profiles(profiles.tag_profiles(tags_df))


def identical_profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily tag sets that are identical across multiple IPs, a sign of shared tooling."""
    return linkage.identical_profile_groups(InputTables(spark, data_dir).tags())


def segment_members(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """List the IPs that match each segment (a saved tag search) on a day."""
    tables = InputTables(spark, data_dir)
    return segments.segment_members(on_day(tables.tags(), day), tables.segments())


def segment_overlap(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Measure membership overlap between segments, to find redundant ones."""
    return segments.segment_overlap(segment_members(spark, data_dir, day))


def tag_history_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse the daily rows into intervals of consecutive days for each IP and tag."""
    output = output or scratch_path(spark, "history")
    return upkeep.write_tag_history(InputTables(spark, data_dir).tags(), output)


def daily_tag_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs that gain, retain and lose each tag per day, to identify unstable tags."""
    return history.tag_churn(InputTables(spark, data_dir).tags())


def tag_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day IP transitions between the levels of each tag family."""
    return history.level_transitions(InputTables(spark, data_dir).tags())
