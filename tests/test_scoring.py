"""Tests for profile scoring against hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tagloom.functions.addresses import LEGACY_RANGES, PRIVATE_RANGES
from tagloom.functions.documents import score_document
from tagloom.operators import profiles, scorecards, scoring, slices
from tagloom.sources import schemas
from tagloom.sources.tables import InputTables
from tests.support import (
    FIVE_TOKENS,
    FOUR_TOKENS,
    assert_rows_equal,
    make_df,
    rows_of,
    make_tag_rows,
)

# Address -> (tokens, expected score, expected score with the legacy filter). None means unscored.
CASES = {
    "203.0.113.1": (FIVE_TOKENS, 38, 38),
    "203.0.113.2": (FOUR_TOKENS, None, None),
    "203.0.113.3": ([*FOUR_TOKENS, FOUR_TOKENS[0]], None, None),
    "203.0.113.4": ([*FOUR_TOKENS, "A11U004_007:2"], 40, 40),
    "203.0.113.5": ([*FOUR_TOKENS, "ZZZ:9"], 28, 28),
    "203.0.113.6": ([*FOUR_TOKENS, "A10U009_001"], 38, 38),
    "203.0.113.7": ([*FOUR_TOKENS, " A10U009_001 :1", "a10u009_001:1"], 38, 38),
    "10.1.2.3": (FIVE_TOKENS, None, None),
    "010.1.2.3": (FIVE_TOKENS, None, None),
    "10.0.0.0": (FIVE_TOKENS, None, 38),
    "10.255.255.255": (FIVE_TOKENS, None, 38),
    "172.16.0.1": (FIVE_TOKENS, None, 38),
    "192.168.1.1": (FIVE_TOKENS, None, 38),
    "172.32.0.1": (FIVE_TOKENS, 38, 38),
    "127.0.0.1": (FIVE_TOKENS, 38, 38),
    "::1": (FIVE_TOKENS, None, None),
    "1.2.3": (FIVE_TOKENS, None, None),
    "300.1.1.1": (FIVE_TOKENS, None, None),
}


def make_tags_df(spark, tokens):
    return make_df(spark, make_tag_rows("203.0.113.1", tokens), schemas.TAGS)


def get_score_document(spark, scorecard, tokens, **options):
    scored = scoring.score_profiles(
        profiles.tag_tokens(make_tags_df(spark, tokens)), scorecard
    )
    return scored.select(score_document(**options)).first()[0]


@pytest.mark.parametrize(
    ("excluded", "place"), [(PRIVATE_RANGES, 1), (LEGACY_RANGES, 2)]
)
def test_profile_and_daily_scores_match_expected(spark, scorecard, excluded, place):
    rows = [row for ip, case in CASES.items() for row in make_tag_rows(ip, case[0])]
    tags = make_df(spark, rows, schemas.TAGS)
    eligibility = scoring.Eligibility(excluded=excluded)
    expected = [
        (ip, case[place]) for ip, case in CASES.items() if case[place] is not None
    ]
    scored_profiles = scoring.score_profiles(
        profiles.tag_tokens(tags), scorecard, eligibility
    )
    assert_rows_equal(scored_profiles.select("ip", "score"), expected)
    assert_rows_equal(
        scoring.daily_scores(tags, scorecard, eligibility).select("ip", "score"),
        expected,
    )


def test_built_in_scorecard_matches_stored_table(spark, scorecard, data_root):
    assert scorecard.agg(count("*"), F.sum("points")).first() == (39, 292)
    assert_rows_equal(
        scorecard, rows_of(InputTables(spark, data_root / "sf0.001").scorecard())
    )


def test_score_document_for_basic_profile(spark, scorecard):
    assert get_score_document(spark, scorecard, FIVE_TOKENS) == (
        '{"ip":"203.0.113.1","sorce":38,"tag_time":"2020-06-07",'
        '"tagList":"{A10U009_001:1, A11U001_001:1, A11U004_007:1, A11U005_002:1, A11U007_005:1}",'
        '"A10U009_001":10,"A11U001_001":5,"A11U004_007":12,"A11U005_002":9,"A11U007_005":2}'
    )


def test_score_document_has_no_duplicate_keys(spark, scorecard):
    tokens = ["A11U001_001:1", "A11U001_001:2", "ip:1", "score", "sorce"]
    assert get_score_document(spark, scorecard, tokens, score_key="score") == (
        '{"ip":"203.0.113.1","score":10,"tag_time":"2020-06-07",'
        '"tagList":"{A11U001_001:1, A11U001_001:2, ip:1, score, sorce}","A11U001_001":5,"sorce":0}'
    )
    with pytest.raises(ValueError, match="already a key"):
        score_document("ip")


def test_scores_may_exceed_32_bits(spark):
    max_int_scorecard = make_df(spark, [("T", 2**31 - 1)], schemas.SCORECARD)
    tokens = profiles.tag_tokens(
        make_tags_df(spark, [f"T:{weight}" for weight in range(5)])
    )
    assert scoring.score_profiles(tokens, max_int_scorecard).first().score == 5 * (
        2**31 - 1
    )


@pytest.fixture
def dated_rows(spark):
    rows = [
        ("T1", "1", "2020-06-01"),
        ("T2", None, "2020-06-01"),
        ("T3", "1", "2020-06-01 10:00:00"),
        ("T1", "1", "2020-06-07"),
        ("T4", "2:9", "2020-06-08"),
        ("T5", "1", "junk"),
    ]
    return make_df(spark, [("a", *row) for row in rows], schemas.TAGS)


@pytest.mark.parametrize(
    ("choose", "days", "expected"),
    [
        (slices.on_day, ["2020-06-01"], ["T1:1", "T2"]),
        (slices.on_day, ["2020-06-08"], ["T4:2"]),
        (slices.loosely_on_day, ["2020-06-01"], ["T1:1", "T2", "T3:1"]),
        (slices.between_days, ["2020-06-01", "2020-06-07"], ["T1:1", "T2", "T3:1"]),
        (slices.on_real_days, [], ["T1:1", "T2", "T4:2"]),
    ],
)
def test_tag_profiles_for_each_date_filter(dated_rows, choose, days, expected):
    assert_rows_equal(
        profiles.tag_profiles(choose(dated_rows, *days)),
        [("a", expected, len(expected))],
    )


def test_null_weights_stay_aligned_with_tags(dated_rows):
    day_df = slices.on_day(dated_rows, "2020-06-01")
    weight_lists = profiles.tag_weight_lists(day_df.union(day_df))
    assert_rows_equal(
        weight_lists, [("a", ["T1", "T1", "T2", "T2"], ["1", "1", None, None])]
    )
    exploded = profiles.explode_profiles(profiles.tag_profiles(day_df))
    assert_rows_equal(exploded, [("a", "T1:1", "T1", "1"), ("a", "T2", "T2", None)])


def test_scorecard_comparison_is_independent_of_batch_size(
    spark, awkward_dir, monkeypatch
):
    tables = InputTables(spark, awkward_dir)
    points = scoring.daily_token_points(tables.tags(), tables.scorecard())
    single_pass_rows = rows_of(
        scorecards.compare_scorecards(points, tables.scorecard_revisions())
    )
    monkeypatch.setattr(scorecards, "CARDS_PER_PASS", 2)
    assert_rows_equal(
        scorecards.compare_scorecards(points, tables.scorecard_revisions()),
        single_pass_rows,
    )
