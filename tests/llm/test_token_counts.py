from functools import cache
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tagloom.llm import transducer
from tagloom.llm.queries import COUNTING_TOKENIZER, resolve_tokenizer_path
from tagloom.llm.token_counts import count_tokens, count_batch_tokens
from tests.llm.corpora import make_edge_case_rows, corpus, generate_text
from tests.support import assert_rows_equal

TEXTS = st.text() | st.text(" ▁-=.\r\ntheina", max_size=80)


@cache
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(COUNTING_TOKENIZER))


@cache
def compiled():
    return transducer.CountingTransducer(library())


def assert_counts(texts, chunk_chars):
    _, counts, running_counts = count_batch_tokens(
        compiled(), [text.encode() for text in texts], chunk_chars
    )
    assert counts.tolist() == [len(library().encode(text)) for text in texts]
    for total, cumulative in zip(counts, running_counts.to_pylist()):
        assert cumulative == sorted(cumulative) and cumulative[-1] == total


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1), st.integers(1, 20))
def test_counts_match_sentencepiece_for_any_chunk_size(texts, chunk_chars):
    assert_counts(texts, chunk_chars)


def test_counts_match_for_concatenated_vocabulary_pieces():
    pieces = [
        library().id_to_piece(piece_id)
        for piece_id in range(library().get_piece_size())
    ]
    Random(0).shuffle(pieces)
    assert_counts(["".join(pieces[i : i + 20]) for i in range(0, len(pieces), 20)], 37)


@pytest.mark.parametrize("unit", [" ", "-", "a", "ab", "=*", "0"])
def test_counts_periodic_texts_with_multiple_states_per_chunk(unit):
    assert_counts([f"x{unit * length}y" for length in (15, 16, 17, 333, 2001)], 19)


@pytest.mark.parametrize("unit", [" ", "-", "a", "=*"])
def test_pass_count_is_bounded_for_long_periodic_text(unit, monkeypatch):
    run_spy = Mock(wraps=compiled().run)
    monkeypatch.setattr(compiled(), "run", run_spy)
    assert_counts(["before", f"xyz{unit * 300_000}y", "after"], 256)
    assert run_spy.call_count < 30


def test_counts_match_after_transition_table_reset(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    for seed in range(3):
        assert_counts([generate_text(Random(seed), 200, "es")], 64)


def test_count_tokens_handles_edge_cases(spark):
    result_df = count_tokens(
        corpus(spark, make_edge_case_rows()), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(library().encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(result_df.drop("running_tokens"), expected)
