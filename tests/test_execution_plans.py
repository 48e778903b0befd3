"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tagloom.algorithms.bitsets import Vocabulary
from tagloom.algorithms.products import count_cooccurrences
from tagloom.operators import history, profiles, score_trends, scoring, slices
from tagloom.operators.ranges import with_narrowest_range
from tagloom.sources import schemas
from tagloom.sources.tables import InputTables, read_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_daily_scoring_uses_pruned_scan_and_single_shuffle(tables):
    daily_tags = slices.on_day(tables.tag_feed(), "2020-06-07")
    scores = scoring.score_profiles(profiles.tag_tokens(daily_tags), tables.scorecard())
    plan = get_physical_plan(scores)
    assert get_plan_operators(scores).count("Exchange") == 1
    assert "EqualTo(dt,2020-06-07)" in plan and "partial_collect_set" in plan
    assert "loaded_at" not in plan and "Python" not in plan


def test_addresses_are_filtered_before_join_and_shuffle(tables):
    scores = scoring.score_profiles(
        profiles.tag_tokens(tables.tags()), tables.scorecard()
    )
    nodes = re.split(r"^\(\d+\) ", get_physical_plan(scores), flags=re.MULTILINE)[1:]
    assert nodes[0].startswith("Scan")
    assert re.match(r"Filter.*RLIKE\(ipid.*168", nodes[1], re.DOTALL)


def test_date_filters_prune_partitions(spark, tables, output):
    slices.on_real_days(tables.tags()).write.partitionBy("dt").parquet(output)
    tags = read_table(spark, output, schemas.TAGS)
    for df in (
        slices.on_day(tags, "2020-06-07"),
        slices.loosely_on_day(tags, "2020-06-07"),
        slices.between_days(tags, "2020-06-01", "2020-06-07"),
    ):
        assert re.search(r"PartitionFilters: \[.*2020-06-07", get_physical_plan(df))


def test_pair_counting_shuffles_baskets_once_without_explode(tables):
    pairs = slices.entity_tag_pairs(tables.tags())
    vocabulary = Vocabulary.of(pairs)
    packed = vocabulary.pack(pairs, ["ipid"])
    assert get_plan_operators(packed).count(
        "Exchange"
    ) == 1 and "partial_bit_or" in get_physical_plan(packed)
    assert "Generate" not in get_plan_operators(count_cooccurrences(packed))


def test_top_scored_applies_window_group_limit_before_shuffle(tables):
    top = score_trends.top_scored(
        scoring.daily_scores(tables.tags(), tables.scorecard())
    )
    assert get_plan_operators(top).count("WindowGroupLimit") == 2


def test_range_lookup_uses_equi_join_without_broadcast(tables, as_if_large):
    scores = scoring.daily_scores(tables.tags(), tables.scorecard())
    operators = get_plan_operators(
        with_narrowest_range(scores, tables.address_ranges())
    )
    assert {name for name in operators if re.search("Join|Cartesian", name)} == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("report", [history.tag_intervals, history.level_transitions])
def test_partial_aggregation_precedes_shuffle_and_window(tables, report):
    index_of = get_plan_operators(report(tables.tags())).index
    assert index_of("HashAggregate") < index_of("Exchange") < index_of("Window")
