from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tagloom.llm import pivots
from tagloom.llm.corpus import DOCUMENTS_SCHEMA
from tagloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import make_edge_case_rows, corpus, numbered, generate_text
from tests.support import assert_rows_equal, make_df, rows_of


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_groups(rows):
    groups = []
    for row in rows:
        member = (row, reference_fingerprint(row[1]))
        matching_groups = [
            g for g in groups if any(distance(member[1], other) <= 2 for _, other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            sum(matching_groups, [member])
        ]
    return groups


def min_doc_id(group):
    return min((row[0] for row, _ in group if row[0] is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus a chain of near-duplicates with dissimilar endpoints."""
    rng = Random(3)
    words = generate_text(rng, 1200).split()
    chain = []
    for step in range(40):
        words[rng.randrange(len(words))] = f"edit{step}"
        chain.append(" ".join(words))
    rng.shuffle(chain)
    return numbered([*chain, chain[0].upper()]) + make_edge_case_rows()


def test_groups_match_brute_force(spark, rows):
    groups = reference_groups(rows)
    assert any(
        distance(a, b) > 2
        for group in groups
        for (_, a), (_, b) in combinations(group, 2)
    )
    expected = [
        (row[0], fingerprint, min_doc_id(group))
        for group in groups
        for row, fingerprint in group
    ]
    assert_rows_equal(group_near_duplicates(corpus(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, as_if_large):
    deduplicated_rows = rows_of(
        drop_near_duplicates(corpus(spark, rows), [*DOCUMENTS_SCHEMA])
    )
    groups = reference_groups(rows)
    assert len(deduplicated_rows) == len(groups)
    for group in groups:
        assert [row[0] for row in deduplicated_rows if row in dict(group)] == [
            min_doc_id(group)
        ]


def test_pivot_coordinates_uniquely_identify_zone_bits():
    distances = np.bitwise_count(np.arange(16)[:, None] ^ pivots.PIVOTS[:4]).astype(int)
    assert len(np.unique(distances[:, 1:] - distances[:, :1], axis=0)) == 16


@pytest.mark.parametrize(
    ("radius", "cell_size"), [(2, 512), (2, 6), (3, 100), (1, 4), (0, 4)]
)
def test_finds_all_near_pairs_when_oversized_cells_split(
    spark, monkeypatch, radius, cell_size
):
    monkeypatch.setattr(pivots, "MAX_CELL_SIZE", cell_size)
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints[:30]) ^ flip_mask)
    fingerprints = sorted(set(map(signed, fingerprints)))
    result_df = pivots.find_near_pairs(
        make_df(spark, zip(fingerprints), "fingerprint long"), radius
    ).distinct()
    assert_rows_equal(
        result_df,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius],
    )
