"""Reports on the daily score history, for analysts and scorecard maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.days import checked_day, shift_day
from tagloom.operators import (
    ranges,
    score_trends,
    scorecards,
    scoring,
    sketches,
    verdicts,
)
from tagloom.operators.scoring import HIGH_SCORE
from tagloom.operators.slices import entity_tag_pairs
from tagloom.plans import REPORT_DAY
from tagloom.sources.tables import InputTables


def family_points_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each daily score into the points contributed by each tag family."""
    return scoring.family_points(_token_points(InputTables(spark, data_dir)))


def scoring_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs dropped by each filter per day, to detect data quality issues in a feed."""
    return scoring.scoring_funnel(InputTables(spark, data_dir).tags())


def top_scored_ips(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Rank each day's top-scoring IPs and include their previous day's scores."""
    return score_trends.top_scored(_scores(InputTables(spark, data_dir)), places)


def rolling_week_scores(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Score each IP daily over a trailing window, to smooth out low-activity days."""
    tables = InputTables(spark, data_dir)
    return score_trends.trailing_scores(tables.tags(), tables.scorecard(), days)


def score_spikes(spark: SparkSession, data_dir: str, jump: int = 15) -> DataFrame:
    """Find scores at least ``jump`` points above the IP's average over the previous week."""
    return score_trends.score_spikes(_scores(InputTables(spark, data_dir)), jump)


def high_score_streaks(
    spark: SparkSession, data_dir: str, high_score: int = HIGH_SCORE, days: int = 3
) -> DataFrame:
    """Find IPs with a high score on at least ``days`` consecutive days."""
    return score_trends.high_score_streaks(
        _scores(InputTables(spark, data_dir)), high_score, days
    )


def subnet_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily scores by /24, /16 and /8 network and overall, to find high-risk subnets."""
    return score_trends.subnet_rollup(_scores(InputTables(spark, data_dir)))


def scores_outside_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scores for IPs outside all excluded ranges."""
    tables = InputTables(spark, data_dir)
    filtered_scores = ranges.drop_excluded_ranges(
        _scores(tables), tables.address_ranges()
    )
    return filtered_scores.select("ip", "tag_time", "score")


def range_holder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily scores with the holder of the narrowest matching range, for notifications."""
    tables = InputTables(spark, data_dir)
    enriched_scores = ranges.with_narrowest_range(
        _scores(tables), tables.address_ranges()
    )
    return enriched_scores.select("ip", "tag_time", "score", "range_id", "holder")


def scorecard_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each proposed scorecard's impact on daily scores and alerts."""
    tables = InputTables(spark, data_dir)
    return scorecards.compare_scorecards(
        _token_points(tables), tables.scorecard_revisions()
    )


def dated_scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day with the scorecard effective on that date, alongside the base score."""
    tables = InputTables(spark, data_dir)
    return scorecards.dated_scores(_token_points(tables), tables.scorecard_revisions())


def scorecard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's score contribution, including unused rules and tags without a rule."""
    tables = InputTables(spark, data_dir)
    return scorecards.scorecard_coverage(_token_points(tables), tables.scorecard())


def high_score_tag_lift(
    spark: SparkSession, data_dir: str, high_score: int = HIGH_SCORE
) -> DataFrame:
    """Compute high-score lift for tags without a rule, to identify candidates for new rules."""
    tables = InputTables(spark, data_dir)
    return scorecards.high_score_lift(
        _token_points(tables), tables.scorecard(), high_score
    )


def score_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against analyst verdicts for each candidate alert threshold."""
    tables = InputTables(spark, data_dir)
    counts = verdicts.labelled_score_counts(_scores(tables), tables.verdicts())
    return verdicts.threshold_quality(counts)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily score percentiles, to set thresholds based on alert volume."""
    return sketches.score_quantiles(_scores(InputTables(spark, data_dir)))


def score_change_reasons(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Attribute each day-over-day score change to the tags that caused it."""
    token_points = _token_points(InputTables(spark, data_dir))
    return score_trends.score_change_reasons(
        token_points, shift_day(day, -1), checked_day(day)
    )


def score_stability(
    spark: SparkSession, data_dir: str, band_width: int = 10
) -> DataFrame:
    """Measure daily score drift from the previous week with the population stability index."""
    return score_trends.score_stability(
        _scores(InputTables(spark, data_dir)), band_width
    )


def tag_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's information value against the verdicts, to select scorecard tags."""
    tables = InputTables(spark, data_dir)
    return verdicts.tag_weight_of_evidence(
        entity_tag_pairs(tables.tags()), tables.verdicts()
    )


def _scores(tables: InputTables) -> DataFrame:
    return scoring.daily_scores(tables.tags(), tables.scorecard())


def _token_points(tables: InputTables) -> DataFrame:
    return scoring.daily_token_points(tables.tags(), tables.scorecard())
