"""Test pair counts and association rules against worked examples and a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from tagloom.algorithms import bitsets, pairing, products
from tagloom.operators import association, cooccurrence
from tagloom.operators.association import RULE_COLUMNS, Thresholds, mine_rules
from tagloom.operators.baskets import Baskets
from tagloom.sources import schemas
from tests.support import (
    assert_rows_equal,
    make_df,
    session_settings,
    collect_sets_by_key,
)

SERVICES = {
    "web1": "http ssh",
    "web2": "http ssh",
    "web3": "http",
    "mail": "smtp ssh",
    "ns": "dns",
}


def make_baskets(spark, pairs, **options):
    return Baskets(make_df(spark, pairs, schemas.ENTITY_TAGS), **options)


def generate_random_pairs(seed):
    """Generate (address, tag) pairs with skew, correlated tags, duplicates and three large baskets."""
    rng = random.Random(seed)
    tags = ["", "Ａ", "\U0001f600", *(f"t{n}" for n in range(137))]
    pairs = [(f"scanner{n}", tag) for n in range(3) for tag in rng.sample(tags, 110)]
    for address in range(150):
        tag_indices = rng.choices(
            range(140), [1 / (n + 1) for n in range(140)], k=rng.randint(1, 5)
        )
        tag_indices += [n ^ 1 for n in tag_indices if rng.random() < 0.7]
        pairs += [(f"a{address}", tags[n]) for n in tag_indices]
    return pairs


def reference_rules(pairs, thresholds):
    baskets = collect_sets_by_key(pairs).values()
    tag_counts = Counter(tag for basket in baskets for tag in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (
            a,
            b,
            tag_counts[a],
            tag_counts[b],
            n,
            n / len(baskets),
            n / tag_counts[a],
            n / tag_counts[b],
        )
        for (b, a), n in pair_counts.items()
        if n >= thresholds.min_count
        and n / len(baskets) > thresholds.min_support
        and n / max(tag_counts[a], tag_counts[b]) > thresholds.min_confidence
    ]


def test_each_stage_matches_worked_example(spark):
    baskets = make_baskets(
        spark, [(ip, tag) for ip in SERVICES for tag in SERVICES[ip].split()]
    )
    tag_counts = {"ssh": 3, "smtp": 1, "http": 3, "dns": 1}
    metrics = [
        ("ssh", "http", 3, 3, 2, 2 / 5, 2 / 3, 2 / 3),
        ("ssh", "smtp", 3, 1, 1, 1 / 5, 1 / 3, 1.0),
    ]
    frequencies = [(tag, n, n, 5) for tag, n in tag_counts.items()]
    candidates = [
        (a, b, tag_counts[a], tag_counts[b]) for a, b in combinations(tag_counts, 2)
    ]
    assert_rows_equal(association.tag_frequency(baskets.rows), frequencies)
    assert_rows_equal(association.candidate_pairs(baskets.rows), candidates)
    assert_rows_equal(association.rule_metrics(baskets), metrics)
    assert_rows_equal(mine_rules(baskets), metrics[:1])


def test_duplicates_only_affect_row_counting_mode(spark):
    baskets = make_baskets(spark, [("u1", "x"), ("u1", "x"), ("u1", "y"), ("u2", "x")])
    assert_rows_equal(mine_rules(baskets), [])
    rules_df = mine_rules(baskets, counting="rows").select(*RULE_COLUMNS)
    assert_rows_equal(rules_df, [("y", "x", 1.0, 2.0, 2 / 3)])


@pytest.mark.parametrize("max_tags", [1023, 2])
def test_row_counting_multiplies_duplicate_counts(spark, monkeypatch, max_tags):
    monkeypatch.setattr(bitsets, "MAX_TAGS", max_tags)
    pairs = generate_random_pairs(9) + [("scanner0", "flood")] * 50
    row_counts = Counter(pairs)
    tag_counts = Counter(tag for _, tag in pairs)
    pair_counts = Counter()
    baskets = collect_sets_by_key(pairs)
    for address, basket in baskets.items():
        for b, a in combinations(sorted(basket), 2):
            pair_counts[a, b] += row_counts[address, a] * row_counts[address, b]
    expected = [
        (a, b, n / len(baskets), n / tag_counts[a], n / tag_counts[b])
        for (a, b), n in pair_counts.items()
        if n / len(baskets) > 0.1 and n / max(tag_counts[a], tag_counts[b]) > 0.2
    ]
    rules_df = mine_rules(
        make_baskets(spark, pairs), Thresholds(0.1, 0.2), counting="rows"
    )
    assert_rows_equal(rules_df.select(*RULE_COLUMNS), expected)


def test_row_counts_may_exceed_32_bits(spark):
    df = spark.range(140_000).selectExpr("'gateway' AS ipid", "string(id % 2) AS tagid")
    assert mine_rules(Baskets(df), counting="rows").first().support == 70_000**2


@pytest.mark.parametrize(("n_others", "n_rules"), [(692, 1), (693, 0)])
def test_support_threshold_is_exclusive(spark, n_others, n_rules):
    pairs = [(f"both{n}", tag) for n in range(7) for tag in "xy"]
    pairs += [(f"other{n}", "z") for n in range(n_others)]
    assert mine_rules(make_baskets(spark, pairs)).count() == n_rules


@pytest.mark.parametrize(
    ("max_tags", "tile_size", "thresholds"),
    [
        pytest.param(1023, 512, Thresholds(0, 0), id="bit sets"),
        pytest.param(
            40, 512, Thresholds(0.05, 0.3), id="bit sets of the frequent tags"
        ),
        pytest.param(2, 512, Thresholds(0, 0.4, 2), id="one tile each"),
        pytest.param(2, 8, Thresholds(0, 0), id="several tiles"),
        pytest.param(2, 8, Thresholds(0, 0, 3), id="scanners withheld"),
        pytest.param(2, 4, Thresholds(0.01, 0.5), id="many baskets withheld"),
    ],
)
def test_each_strategy_matches_reference_rules(
    spark, monkeypatch, max_tags, tile_size, thresholds
):
    monkeypatch.setattr(bitsets, "MAX_TAGS", max_tags)
    monkeypatch.setattr(pairing, "TILE_SIZE", tile_size)
    pairs = generate_random_pairs(tile_size)
    expected = reference_rules(pairs, thresholds)
    assert expected
    assert_rows_equal(mine_rules(make_baskets(spark, pairs), thresholds), expected)


def test_populations_are_counted_separately_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(products, "BASKETS_PER_CHUNK", 20)
    pairs = generate_random_pairs(1)
    thresholds = Thresholds(0, 0, 2)
    expected = [
        (digit, *rule)
        for digit in "0123456789"
        for rule in reference_rules(
            [pair for pair in pairs if pair[0][-1] == digit], thresholds
        )
    ]
    baskets = make_baskets(spark, pairs, population=substring("ipid", -1, 1))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(mine_rules(baskets, thresholds), expected)


@pytest.mark.parametrize("n_tags", [63, 64, bitsets.MAX_TAGS])
def test_bitset_pack_unpack_round_trip(spark, n_tags):
    pairs = {(f"a{n % k}", f"t{n}") for n in range(n_tags) for k in (3, 5)}
    df = make_df(spark, pairs, schemas.ENTITY_TAGS)
    vocabulary = bitsets.Vocabulary.of(df)
    assert_rows_equal(
        vocabulary.unpack(vocabulary.pack(df, ["ipid"])).drop("bits"), pairs
    )


def test_vocabulary_enforces_tag_count_and_byte_limits(spark):
    many_tags_df = spark.range(bitsets.MAX_TAGS + 1).selectExpr("string(id) AS tagid")
    assert bitsets.Vocabulary.of(many_tags_df) is None
    long_tags_df = spark.range(40).selectExpr(
        "concat(id, repeat('x', 1000000)) AS tagid"
    )
    assert bitsets.Vocabulary.of(long_tags_df) is None
    assert (
        bitsets.Vocabulary.of(many_tags_df.limit(500).union(long_tags_df.limit(1))).size
        == 501
    )


def test_invalid_utf8_tags_remain_distinct(spark):
    df = spark.range(2).selectExpr(
        "'a' AS ipid", "string(unhex(concat('F', id + 8))) AS tagid"
    )
    pairs_df = cooccurrence.count_baskets(Baskets(df)).pairs
    assert pairs_df.select(F.hex("tag_a"), F.hex("tag_b"), "count_ab").collect() == [
        ("F9", "F8", 1)
    ]


def test_oversized_basket_is_fully_counted(spark):
    """The scanner address has all 40,000 tags, so a naive self-join would emit 800 million pairs."""
    tags_df = spark.range(40_000).selectExpr("id div 2 AS kit", "string(id) AS tagid")
    ipid_expr = "explode(array('scanner', concat('x', kit), concat('y', kit))) AS ipid"
    rules_df = mine_rules(
        Baskets(tags_df.selectExpr(ipid_expr, "tagid")), Thresholds(0, 0.5, 3)
    )
    assert rules_df.groupBy("count_ab").count().collect() == [(3, 20_000)]


@pytest.mark.parametrize(
    "values", [(-0.1, 0.5), (0.1, 1.5), (float("nan"), 0.5), (0.1, 0.5, 0)]
)
def test_rejects_invalid_thresholds(values):
    with pytest.raises(ValueError, match="threshold"):
        Thresholds(*values)


def test_rejects_invalid_counting_mode(spark):
    with pytest.raises(ValueError, match="counting"):
        mine_rules(make_baskets(spark, []), counting="users")
