from itertools import groupby
from random import Random

import numpy as np
import pytest

from tagloom.llm import repeats
from tagloom.llm.difference_cover import (
    MIN_DEPTH,
    DifferenceCoverBlock,
    argsort_suffixes,
    rank_sampled_suffixes,
)
from tagloom.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import make_edge_case_rows, corpus, numbered, generate_text
from tests.support import assert_rows_equal, make_df


def reference_removals(rows, window):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[offset : offset + window], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[text[offset : offset + window]] < doc_id:
                removal_mask[offset : offset + window] = b"\x01" * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


@pytest.mark.parametrize("depth", [12, 200])
def test_sorts_suffixes_across_blocks(spark, depth):
    rng = Random(depth)
    texts = [
        bytes(rng.choices(b"ab", k=depth + extra))
        for extra in (0, 1, 123, 124, 125, 300)
    ]
    texts += [
        texts[-1],
        b"b" + texts[-1],
        b"a" * 290,
        b"mississippi" * 29,
        "ÿ\x01é".encode() * 50,
    ]
    texts += [
        texts[5][:offset] + b"c" + texts[5][offset + 1 :]
        for offset in (depth - 1, depth + 40)
    ]
    rows = [(block_id, text, [0], [len(text)]) for block_id, text in enumerate(texts)]
    blocks_df = make_df(
        spark, rows, "block long, text binary, offsets array<long>, lengths array<long>"
    )
    suffixes, sort_keys = [], []
    for row in rank_sampled_suffixes(
        blocks_df, sum(map(len, texts)), depth, range_size=100
    ).rows.collect():
        cover = DifferenceCoverBlock(row.asDict())
        for residue in range(3):
            starts = np.flatnonzero(
                cover.residues[: len(row.text) - depth + 1] == residue
            )
            suffixes += [row.text[start : start + depth] for start in starts]
            sort_keys.append(
                [np.full_like(starts, residue), *cover.ranks_ahead(starts, residue)]
            )
    order = argsort_suffixes(
        b"".join(suffix[:MIN_DEPTH] for suffix in suffixes), *np.hstack(sort_keys)
    )
    assert len(suffixes) == sum(len(text) - depth + 1 for text in texts)
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_removals_match_brute_force(spark):
    rng = Random(0)
    passage = generate_text(rng, 400, "de")
    min_match = "".join(rng.choices("klmnopq", k=50))
    texts = [
        *(
            f"{generate_text(rng, 30)}{passage[n % 2 * 9 :][:300]}{n}"
            for n in range(60)
        ),
        *(passage.replace(word, "changed") for word in passage.split()[:4]),
        *[passage] * 5,
        *(
            f"<{min_match}>",
            f"[{min_match[:49]}]",
            f"({min_match})",
            min_match,
            min_match,
            min_match[:49],
            min_match[:49],
            min_match * 2,
        ),
        *(
            min_match[:25],
            min_match[25:],
            "a" * 49,
            "a" * 50,
            "a" * 2500 + "b",
            "\x00" * 60,
            "\x00" * 70,
        ),
    ]
    rng.shuffle(texts)
    rows = numbered(texts, -3) + make_edge_case_rows()
    result_df = remove_duplicate_substrings(corpus(spark, rows), block_size=2000)
    assert_rows_equal(result_df, reference_removals(rows, 50))


def test_removes_dense_duplicates_across_many_ranges(spark, as_if_large):
    rng = Random(1)
    rows = numbered(
        "".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)
    )
    result_df = remove_duplicate_substrings(
        corpus(spark, rows), window=12, block_size=150
    )
    assert_rows_equal(result_df, reference_removals(rows, 12))


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "KEY_BITS", 4)
    rng = Random(2)
    passages = [generate_text(rng, 15) for _ in range(40)] * 2
    rows = numbered(
        f"{generate_text(rng, rng.randint(0, 60))} {passage}" for passage in passages
    )
    assert_rows_equal(
        remove_duplicate_substrings(corpus(spark, rows)), reference_removals(rows, 50)
    )
