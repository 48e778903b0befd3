"""Test the distributed algorithms against pure Python references on random inputs."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col

from tagloom.algorithms import pairing
from tagloom.algorithms.components import connected_components
from tagloom.algorithms.periods import find_consecutive_periods
from tagloom.functions.addresses import LAST_ADDRESS
from tagloom.operators import itemsets
from tagloom.operators.association import Thresholds
from tagloom.operators.ranges import with_narrowest_range
from tagloom.operators.similarity import find_similar_pairs
from tagloom.sources import schemas
from tests.support import assert_rows_equal, make_df, collect_sets_by_key


def test_merges_consecutive_periods_across_bitmasks(spark):
    rng, rows, expected = random.Random(1), [], []
    for key, density in enumerate([0.004, 0.1, 0.5, 0.9, 0.99, 1] * 5):
        offsets = [n for n in range(-200, 200) if rng.random() < density]
        days = [date(1970, 1, 1) + timedelta(n) for n in offsets]
        rows += [(key, day) for day in days * 2]
        for _, run in groupby(
            enumerate(days), lambda item: item[1] - timedelta(item[0])
        ):
            run = [day for _, day in run]
            expected.append((key, run[0], run[-1]))
    # The last bit of bitmask 0 and the first bit of bitmask 2 must not be merged.
    nonadjacent_days = [date(1970, 1, 1) + timedelta(n) for n in (63, 128)]
    rows += [(-1, day) for day in nonadjacent_days]
    expected += [(-1, day, day) for day in nonadjacent_days]
    assert_rows_equal(
        find_consecutive_periods(make_df(spark, rows, "k int, day date"), ["k"]),
        expected,
    )


def test_tiled_self_join_emits_each_pair_once(spark, as_if_large):
    sizes = [1, 2, pairing.TILE_SIZE, pairing.TILE_SIZE + 1, 50]
    df = make_df(
        spark, [(size, n) for size in sizes for n in range(size)], "size int, n int"
    )
    expected = [(size, a, b) for size in sizes for b, a in combinations(range(size), 2)]
    assert_rows_equal(pairing.self_join_pairs(df, ["size"], col("n")), expected)


def test_range_join_selects_narrowest_range(spark):
    rng = random.Random(2)
    bounds = [
        (None, 9),
        (9, None),
        (9, 3),
        (-(2**63), 2),
        (LAST_ADDRESS - 3, 2**63 - 1),
    ]
    for _ in range(300):
        first = rng.choice([0, 2**16, 2**31]) + rng.randrange(2 ** rng.randint(1, 24))
        bounds.append((first, first + rng.randrange(2 ** rng.randint(0, 30))))
    ranges = [
        (n, first, last, f"h{n}", None) for n, (first, last) in enumerate(bounds * 2)
    ]
    boundary_values = {
        bound + offset
        for pair in bounds
        for bound in pair
        if bound is not None
        for offset in (-1, 0, 1)
    }
    addresses = [
        address
        for address in {*boundary_values, LAST_ADDRESS}
        if 0 <= address <= LAST_ADDRESS
    ]

    def find_narrowest_range(address):
        matches = [
            (last - first, n, holder)
            for n, first, last, holder, _ in ranges
            if None not in (first, last) and first <= address <= last
        ]
        return min(matches)[1:] if matches else (None, None)

    result_df = with_narrowest_range(
        make_df(spark, zip(addresses), "ip_long bigint"),
        make_df(spark, ranges, schemas.ADDRESS_RANGES),
    )
    assert_rows_equal(
        result_df, [(address, *find_narrowest_range(address)) for address in addresses]
    )


def test_connected_components_on_chain_star_and_triangles(spark, as_if_large):
    rng = random.Random(3)
    nodes = [f"n{n}" for n in rng.sample(range(1000), 460)]
    chain, star = nodes[:300], nodes[300:400]
    triangles = [nodes[n : n + 3] for n in range(400, 460, 3)]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [pair for triangle in triangles for pair in combinations(triangle, 2)] * 2
    components = [chain, star, *triangles]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "x string, y string"), "x", "y"),
        expected,
    )


@pytest.mark.parametrize(("threshold", "min_tags"), [("4/5", 5), ("1/2", 2), ("1", 1)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold, min_tags):
    rng, pairs = random.Random(4), []
    for cluster, size in enumerate([*range(1, 34), 60, 64, 65, 90]):
        base_tags = rng.sample(range(3 * size + 5), size)
        for member in range(5):
            sampled_tags = rng.sample(base_tags, size - rng.randrange(size // 5 + 1))
            extra_tags = rng.sample(range(400), rng.choice([0, 0, 1, size // 6]))
            pairs += [
                (f"a{cluster}-{member}", f"t{tag}") for tag in sampled_tags + extra_tags
            ]
    tag_sets = {
        ip: tags
        for ip, tags in collect_sets_by_key(pairs).items()
        if len(tags) >= min_tags
    }
    similarities = {
        (a, b): Fraction(len(tag_sets[a] & tag_sets[b]), len(tag_sets[a] | tag_sets[b]))
        for b, a in combinations(sorted(tag_sets), 2)
    }
    min_similarity = Fraction(threshold)
    expected = [
        (*pair, float(value))
        for pair, value in similarities.items()
        if value >= min_similarity
    ]
    result_df = find_similar_pairs(
        make_df(spark, pairs, schemas.ENTITY_TAGS), float(min_similarity), min_tags
    )
    assert_rows_equal(result_df, expected)


def test_frequent_itemsets_and_productive_rules_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        {tag for tag in "abcdefg" if rng.random() < 0.6} | {f"own{n}"}
        for n in range(70)
    ]
    candidates = [
        tags for size in range(1, 8) for tags in combinations("abcdefg", size)
    ]
    support_counts = {
        tags: sum(basket >= set(tags) for basket in baskets) for tags in candidates
    }
    frequent = {tags: n for tags, n in support_counts.items() if n >= 5}

    def confidence(antecedent, consequent):
        return Fraction(
            support_counts[tuple(sorted([*antecedent, consequent]))],
            support_counts[antecedent],
        )

    expected_rules = []
    for tags, n in frequent.items():
        for tag in tags if len(tags) > 2 else ():
            antecedent = tuple(other for other in tags if other != tag)
            subsets = [
                subset
                for size in range(1, len(antecedent))
                for subset in combinations(antecedent, size)
            ]
            if confidence(antecedent, tag) > max(
                0.5, *(confidence(subset, tag) for subset in subsets)
            ):
                expected_rules.append(
                    (
                        list(antecedent),
                        tag,
                        n,
                        n / 70,
                        float(confidence(antecedent, tag)),
                    )
                )

    pairs = [(f"a{n}", tag) for n, basket in enumerate(baskets) for tag in basket]
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_df(spark, pairs, schemas.ENTITY_TAGS), Thresholds(min_count=5)
    )
    assert_rows_equal(
        itemsets_df,
        [(list(tags), len(tags), n, n / 70) for tags, n in frequent.items()],
    )
    assert max(len(rule[0]) for rule in expected_rules) >= 4
    assert_rows_equal(itemsets.mine_productive_rules(itemsets_df), expected_rules)
