"""Tests for report operators on small inputs with hand-computed results."""

import math
from datetime import datetime

import pytest

from tagloom.operators import quality, score_trends, scoring, segments, verdicts
from tagloom.sources import schemas
from tests.support import FIVE_TOKENS, assert_rows_equal, make_df, make_tag_rows

ADDRESS = "203.0.113.1"
SATURDAY, SUNDAY = "2020-06-06", "2020-06-07"


@pytest.fixture
def decisions(spark):
    rows = [(1, "bad", True), (2, "good", True), (3, "good", False), (4, "new", None)]
    return make_df(
        spark, [(*row, datetime(2020, 6, row[0])) for row in rows], schemas.VERDICTS
    )


def test_score_stability_when_band_shares_swap(spark):
    """With additive smoothing of 0.5, the band shares go from (0.7, 0.3) to (0.3, 0.7)."""
    rows = [(SATURDAY, score) for score in (10, 11, 19, 20)]
    rows += [(SUNDAY, score) for score in (19, 20, 21, 29)]
    result = score_trends.score_stability(
        make_df(spark, rows, "tag_time string, score long")
    )
    assert_rows_equal(result, [(SUNDAY, 4, 4, 0.8 * math.log(7 / 3))])


def test_score_change_is_attributed_to_changed_tags(spark, scorecard):
    rows = make_tag_rows(ADDRESS, FIVE_TOKENS, SATURDAY) + make_tag_rows(
        ADDRESS, [*FIVE_TOKENS[1:], "A11U007_005:2", "x"]
    )
    points = scoring.daily_token_points(make_df(spark, rows, schemas.TAGS), scorecard)
    assert_rows_equal(
        score_trends.score_change_reasons(points, SATURDAY, SUNDAY),
        [
            (ADDRESS, "A11U001_001", 5, 0, 38, 35),
            (ADDRESS, "A11U007_005", 2, 4, 38, 35),
        ],
    )


def test_trailing_scores_deduplicate_tokens_over_seven_day_window(spark, scorecard):
    rows = make_tag_rows(ADDRESS, FIVE_TOKENS[:3], "2020-06-01") + make_tag_rows(
        ADDRESS, FIVE_TOKENS[2:], SUNDAY
    )
    rows += make_tag_rows(ADDRESS, FIVE_TOKENS[2:], "2020-06-08")
    result = score_trends.trailing_scores(
        make_df(spark, rows, schemas.TAGS), scorecard, 7
    )
    assert_rows_equal(result.select("ip", "n_tokens", "score"), [(ADDRESS, 5, 38)])


def test_weight_of_evidence_for_tags_in_one_or_both_classes(spark, decisions):
    rows = [("bad", "x"), ("bad", "y"), ("good", "y"), ("new", "x")]
    pairs = make_df(spark, rows, schemas.ENTITY_TAGS)
    expected = [("x", 1, 0, math.log(3), 0.5 * math.log(9)), ("y", 1, 1, 0.0, 0.0)]
    assert_rows_equal(verdicts.tag_weight_of_evidence(pairs, decisions), expected)


def test_risk_propagation_after_two_steps(spark, decisions):
    """The shared tag's risk rises to 3/4, then 7/8, and propagates to the unlabeled address."""
    pairs = make_df(
        spark, [("bad", "x"), ("new", "x"), ("good", "y")], schemas.ENTITY_TAGS
    )
    expected = [("bad", True, 1.0), ("good", True, 0.0), ("new", False, 7 / 8)]
    assert_rows_equal(verdicts.propagate_risk(pairs, decisions, steps=2), expected)


def test_segment_overlap_with_superset(spark):
    members = [(9, "a"), (9, "b"), (10, "a"), (10, "b"), (10, "c"), (11, "d")]
    result = segments.segment_overlap(
        make_df(spark, members, "segment_id long, ipid string")
    )
    assert_rows_equal(result, [(10, 9, 2, 2 / 3, 1.0)])


def test_feed_completeness_uses_earliest_arrival_per_row(spark):
    arrivals = [("a", 7), ("a", 9), ("b", 7), ("c", 7), ("d", 10)]
    rows = [
        (ADDRESS, tag, "1", SUNDAY, datetime(2020, 6, day, 23)) for tag, day in arrivals
    ]
    result = quality.feed_completeness(make_df(spark, rows, schemas.TAG_FEED))
    assert_rows_equal(result, [(SUNDAY, 0, 3, 0.75), (SUNDAY, 3, 1, 1.0)])
