import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import decontamination
from tagloom.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.corpora import make_edge_case_rows, corpus, numbered, generate_text
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_hits(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2)))
def test_suffix_arrays_are_sorted(symbols):
    symbols = [*symbols, 3]
    actual = decontamination.build_suffix_array(np.array(symbols)).tolist()
    assert actual == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 250])
def test_hits_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", block_bytes)
    rng = Random(0)
    words_a, words_b, null_id_words = (generate_text(rng, 30).split() for _ in range(3))
    items = [
        (9, " ".join(words_a)),
        (10, " ".join(words_a[5:20])),
        (11, " ".join(words_b)),
    ]
    items += [(12, "two-WORDS"), (13, None), (14, "..."), (15, "ab " * 12)]
    items += [(None, " ".join(null_id_words)), items[0]]
    passages = [
        words_a,
        words_a[:9],
        words_a[:10],
        words_a[20:],
        words_a[:6],
        words_a[6:12],
        words_b[3:14] + words_a,
        null_id_words,
    ]
    texts = [
        f"{generate_text(rng, 20)} {' -- '.join(passage).upper()} zz"
        for passage in passages
    ]
    rows = (
        numbered([*texts, *map(" ".join, passages), "two", "words"])
        + make_edge_case_rows()
    )
    docs = corpus(spark, rows)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)

    expected = [(row[0], *reference_hits(row[1], items)) for row in rows]
    actual = decontamination.find_contamination(docs, benchmark)
    assert_rows_equal(actual.drop("longest_match"), expected)
    longest_matches = actual.filter("doc_id BETWEEN 0 AND 2").select(
        "doc_id", "longest_match"
    )
    assert_rows_equal(longest_matches, [(0, 30), (1, 0), (2, 10)])
    clean_rows = [
        row
        for row, (_, _, hit_positions, _) in zip(rows, expected)
        if not hit_positions
    ]
    assert_rows_equal(
        decontamination.drop_contaminated(docs, benchmark, [*DOCUMENTS_SCHEMA]),
        clean_rows,
    )


def test_finds_longest_match_and_valid_offset_for_each_benchmark_suffix(spark):
    rng = Random(1)
    texts = [" ".join(rng.choices("abc", k=40)) for _ in range(12)]
    item_text = " ".join(rng.choices("abc", k=25) + ["unseen", "a"])
    benchmark = make_df(spark, [(1, item_text)], ITEMS_SCHEMA)
    matches = decontamination.find_longest_matches(
        corpus(spark, numbered(texts)), benchmark
    ).collect()
    assert sorted(row.item_word for row in matches) == [*range(25), 26]
    doc_suffixes = [tokenize(text)[i:] for text in texts for i in range(40)]
    for row in matches:
        item_suffix = tokenize(item_text)[row.item_word :]
        assert row.length == max(
            len(commonprefix([item_suffix, suffix])) for suffix in doc_suffixes
        )
        assert (
            tokenize(texts[row.doc_id])[row.doc_word :][: row.length]
            == item_suffix[: row.length]
        )


def test_empty_benchmark_produces_no_hits(spark):
    docs = corpus(spark, numbered(["a b"]))
    actual = decontamination.find_contamination(docs, make_df(spark, [], ITEMS_SCHEMA))
    assert_rows_equal(actual, [(0, 2, [], [], 0)])
