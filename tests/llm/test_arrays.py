import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import arrays
from tagloom.llm.number_codec import pack, pack_runs, unpack, unpack_runs
from tagloom.llm.spans import split_around_spans, merged
from tagloom.llm.words import PUNCTUATION_LOWERCASE_TABLE, WHITESPACE_TABLE, WordBuffer

NON_NEGATIVE_INT64S = st.integers(0, 3) | st.integers(0, 2**63 - 1)
SIGNED_INT64S = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(
    st.lists(st.tuples(NON_NEGATIVE_INT64S, NON_NEGATIVE_INT64S, NON_NEGATIVE_INT64S))
)
def test_rows_sort_lexicographically(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    order, run_starts = arrays.argsort_with_run_starts(*columns)
    assert [rows[i] for i in order] == sorted(rows)
    assert [rows[i] for i in order[run_starts]] == sorted(set(rows))
    ranks = arrays.dense_ranks(arrays.composite_keys(*columns))
    assert ranks.tolist() == [sorted(set(rows)).index(row) for row in rows]
    distinct, inverse_indices = arrays.unique_rows(*columns)
    assert (
        list(zip(*distinct)) == sorted(set(rows))
        and inverse_indices.tolist() == ranks.tolist()
    )


@settings(deadline=None)
@given(st.lists(st.tuples(SIGNED_INT64S, NON_NEGATIVE_INT64S)), st.booleans())
def test_pack_unpack_round_trip(rows, ascending):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    bounds = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    runs = pack_runs(columns, bounds, ascending) + pack_runs(
        [[1], [2]], [0, 1], ascending
    )
    unpacked, unpacked_bounds = unpack_runs(runs)
    assert (
        list(zip(*unpacked)) == [*rows, (1, 2)]
        and unpacked_bounds[:-1].tolist() == bounds
    )
    assert np.array_equal(unpack(pack(columns[1])), columns[1])


@settings(deadline=None)
@given(st.lists(st.text("aB1é \n\x0b_.\x00 "), min_size=1))
def test_word_buffer_matches_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    raw_words = WordBuffer.of(encoded, WHITESPACE_TABLE)
    normalized_words = WordBuffer.of(encoded, PUNCTUATION_LOWERCASE_TABLE)
    for index, text in enumerate(encoded):
        assert raw_words.text(index).split(b" ")[:-1] == re.findall(
            rb"[^\x20\x09-\x0D]+", text
        )
        assert normalized_words.text(index).split() == re.findall(
            rb"[a-z0-9\x80-\xff]+", text.lower()
        )
    assert raw_words.counts().tolist() == [len(text.split()) for text in encoded]


def test_merges_adjacent_and_nested_spans():
    spans = [
        {"start": start, "end": end} for start, end in [(7, 8), (1, 4), (2, 3), (4, 5)]
    ]
    assert split_around_spans("0123456789", merged(spans)) == ["0", "56", "89"]
