"""Check each built-in query against its reference SQL."""

import re
from pathlib import Path

import pytest

from tagloom.operators.association import Thresholds
from tagloom.plans.registry import named_queries
from tests.sample_tables import POINTS, write_tables
from tests.support import assert_matches_sql, run_sql, get_reference_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(QUERIES[name])]

# Queries whose execution strategy depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "tag_association_rules_rows",
    "candidate_tag_pairs",
    "rule_drift",
    "network_association_rules",
    "related_tags_top",
    "exclusive_tag_pairs",
    "next_day_tag_rules",
    "linked_address_groups",
    "similar_address_pairs",
    "identical_profile_groups",
    "segment_members",
    "range_holder_scores",
    "verdict_risk_spread",
    "unusual_profiles",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"scorecard": list(POINTS.items())}
    )


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), data_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_standard_tables(spark, data_root, name):
    check(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert run_sql(awkward_dir, get_reference_sql(QUERIES[name])).num_rows > 0
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_input_strategy(spark, awkward_dir, as_if_large, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "options", "edits"),
    [
        ("ip_scores", {"day": "2020-05-29"}, {"2020-06-07": "2020-05-29"}),
        ("top_scored_ips", {"places": 3}, {"<= 100": "<= 3"}),
        ("rolling_week_scores", {"days": 2}, {"e - 6": "e - 1"}),
        ("score_spikes", {"jump": 2}, {"+ 15": "+ 2"}),
        (
            "high_score_streaks",
            {"high_score": 35, "days": 2},
            {">= 3": ">= 2", ">= 60": ">= 35"},
        ),
        ("related_tags_top", {"places": 2}, {"<= 10": "<= 2"}),
        (
            "rule_tag_clusters",
            {"thresholds": Thresholds(0.01, 0.2)},
            {"> 0.5": "> 0.2"},
        ),
        (
            "wide_vocabulary_rules",
            {"entity_column": "tagid", "tag_column": "ipid"},
            {"SELECT 0, ipid, tagid": "SELECT 0, tagid, ipid"},
        ),
    ],
)
def test_matches_sql_with_custom_options(spark, awkward_dir, name, options, edits):
    statement = get_reference_sql(QUERIES[name])
    for default, replacement in edits.items():
        assert default in statement
        statement = statement.replace(default, replacement)
    result = QUERIES[name](spark, awkward_dir, **options)
    assert not result.isEmpty()
    assert_matches_sql(result, awkward_dir, statement)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        check(spark, name, empty_dir)
    else:
        expected = {"learned_scorecard": len(POINTS), "search_cluster_delivery": 1}.get(
            name, 0
        )
        assert len(QUERIES[name](spark, empty_dir).collect()) == expected


def test_docs_list_every_query():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert re.findall(r"^\| `(\w+)`", docs_path.read_text(), re.MULTILINE) == list(
        QUERIES
    )
