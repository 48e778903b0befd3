"""Tests that addresses sharing many tags do not cause a quadratic row explosion."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import count, explode, lit, spark_partition_id, struct

from tagloom.algorithms import bitsets, identical_sets, pairing
from tagloom.models.forecast import forecast_tags
from tagloom.models.novelty import profile_surprise
from tagloom.operators import cooccurrence
from tagloom.operators.association import Thresholds, candidate_pairs, mine_rules
from tagloom.operators.baskets import Baskets
from tagloom.operators.similarity import find_similar_pairs
from tagloom.operators.tag_relations import related_tags
from tagloom.sources import schemas
from tests.support import assert_rows_equal, make_df, collect_sets_by_key
from tests.test_association import reference_rules, generate_random_pairs

N_TAGS = 20_000


@pytest.fixture
def scanners(spark):
    """Return three addresses that share the same 20,000 tags (200 million possible tag pairs)."""
    ip_expr = "explode(array('s1', 's2', 's3')) AS ipid"
    return spark.range(N_TAGS).selectExpr(
        ip_expr, "format_string('t%05d', id) AS tagid"
    )


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_related_tags_with_identical_scanners(scanners):
    related = related_tags(Baskets(scanners))
    assert related.groupBy("count_ab", "lift").count().collect() == [
        (3, 1.0, 10 * N_TAGS)
    ]
    single_tag_df = related.filter("tagid = 't00004'").select("place", "related_tag")
    assert_rows_equal(
        single_tag_df, enumerate((f"t{n:05d}" for n in range(11) if n != 4), 1)
    )


def test_related_tags_match_brute_force_with_tied_equivalence_classes(spark):
    pairs = [
        (ip, f"{copy}{tag}")
        for ip, tag in generate_random_pairs(2)
        for copy in range(len(tag) + 1)
    ]
    baskets = collect_sets_by_key(pairs).values()
    tag_counts = Counter(tag for basket in baskets for tag in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    candidates_by_tag = collect_sets_by_key(
        (
            tag,
            (
                -Fraction(n * len(baskets), tag_counts[tag] * tag_counts[other]),
                -n,
                other,
            ),
        )
        for (tag, other), n in pair_counts.items()
        if n >= 3
    )
    expected = [
        (tag, rank, other, -n, float(-lift))
        for tag, candidates in candidates_by_tag.items()
        for rank, (lift, n, other) in enumerate(sorted(candidates)[:4], 1)
    ]
    assert_rows_equal(
        related_tags(Baskets(make_df(spark, pairs, schemas.ENTITY_TAGS)), 4), expected
    )


def test_surprise_and_forecast_with_identical_scanners(spark, scanners):
    days = explode(lit(["2020-06-06", "2020-06-07"]))
    scores = profile_surprise(scanners.withColumn("dt", days), "2020-06-07")
    surprise = -math.log(4 / 5)
    assert_rows_equal(
        scores, [(ip, N_TAGS, surprise, surprise) for ip in ("s1", "s2", "s3")]
    )

    history = scanners.union(make_df(spark, [("new", "t00001")], schemas.ENTITY_TAGS))
    expected = [("new", rank, f"t0000{n}") for rank, n in enumerate((0, 2, 3, 4, 5), 1)]
    assert_rows_equal(forecast_tags(history).voted, expected)


def test_partially_overlapping_scanners_shuffle_few_pairs(spark, monkeypatch):
    rng = random.Random(0)
    pairs = [
        (f"s{n}", f"t{tag}") for n in range(30) for tag in rng.sample(range(1100), 330)
    ]
    shuffled_row_counts = []
    original_per_pair = cooccurrence._per_pair

    def spy_per_pair(*args):
        shuffled_row_counts.append(original_per_pair(*args).count())
        return original_per_pair(*args)

    monkeypatch.setattr(bitsets, "MAX_TAGS", 100)
    monkeypatch.setattr(cooccurrence, "_per_pair", spy_per_pair)
    thresholds = Thresholds(0, 0.5, 5)
    rules = mine_rules(Baskets(make_df(spark, pairs, schemas.ENTITY_TAGS)), thresholds)
    assert_rows_equal(rules, reference_rules(pairs, thresholds))
    assert 0 < sum(shuffled_row_counts) < math.comb(1100, 2) / 10


def test_pairs_for_skewed_key_are_spread_across_partitions(spark):
    items = spark.range(1500).selectExpr("'gateway' AS ipid", "string(id) AS item")
    pairs = pairing.cross_join_pairs(items, items, ["ipid"])
    assert pairs.count() == 1500**2 and max_partition_fraction(pairs) < 0.5
    assert (
        max_partition_fraction(candidate_pairs(items.limit(480).toDF("ipid", "tagid")))
        < 0.3
    )


def test_fingerprint_collisions_cause_no_false_positives(spark, monkeypatch):
    size_only_fingerprint = struct(count("*").alias("size"))
    monkeypatch.setattr(
        identical_sets, "set_fingerprint", lambda _: size_only_fingerprint
    )
    tags_by_ip = {"a": "vw", "b": "xy", "c": "xy", "d": "xz", "e": "vw"}
    pairs = make_df(
        spark,
        [(ip, tag) for ip in tags_by_ip for tag in tags_by_ip[ip]],
        schemas.ENTITY_TAGS,
    )
    assert_rows_equal(
        find_similar_pairs(pairs, min_tags=2), [("c", "b", 1.0), ("e", "a", 1.0)]
    )
