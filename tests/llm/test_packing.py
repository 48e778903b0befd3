import math
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import packing, word_encoder
from tagloom.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    corpus,
    numbered,
    generate_text,
)
from tests.support import make_df


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_CACHE_BYTES", 20_000)
    encoder = word_encoder.WordEncoder(resolve_tokenizer_path(name))
    rng = Random(0)
    tokenizer_edge_cases = [
        "a~ ~ b~c ~~",
        "<|ENDOFTEXT|> A.",
        "J\u030c W\u030a",
        "IT'S e.g., a.'s x... B,!",
    ]
    batches = [[""], tokenizer_edge_cases, [text or "" for text in EDGE_CASE_TEXTS]] * 2
    for texts in batches + [[generate_text(rng, 300, "de"), ""] for _ in range(6)]:
        actual = encoder.encode([text.encode() for text in texts])
        assert [token_ids.tolist() for token_ids in actual] == reference_token_ids(
            name, texts
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=10), st.integers(0, 60))
def test_subset_sum_minimizes_unused_capacity(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    selected = packing.solve_subset_sum(
        np.bincount(np.array(lengths, int), minlength=61), capacity
    )
    assert sum(selected.elements()) == max(reachable_sums)
    assert selected <= Counter(lengths)


def test_bin_packing_outperforms_first_fit_decreasing():
    sequence_ids, _ = packing.bin_pack_shard(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert sequence_ids.tolist() == [0, 1, 1, 0, 0, 1]


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = Random(1), 256
    rows = make_edge_case_rows() + numbered(
        generate_text(rng, rng.randint(1, 150)) for _ in range(300)
    )
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        corpus(spark, rows), tokenizer_path, 2, capacity
    )
    packed = packing.pack_pieces(pieces, capacity, pieces_per_shard=300)
    assembled = packing.assemble_sequences(packed, -1, capacity)
    sequences = {row.sequence_id: row for row in assembled.collect()}

    actual = Counter()
    sorted_pieces = packed.orderBy("sequence_id", "offset").collect()
    for sequence_id, group in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        sequence_pieces, input_ids = list(group), sequences[sequence_id].input_ids
        *offsets, n_tokens = accumulate(sequences[sequence_id].piece_lengths, initial=0)
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and n_tokens <= capacity
        assert input_ids[n_tokens:] == [-1] * (
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        )
        for p in sequence_pieces:
            actual[
                p.doc_id,
                p.start,
                p.doc_tokens,
                *input_ids[p.offset : p.offset + p.length],
            ] += 1

    expected = Counter()
    for row, token_ids in zip(
        rows, reference_token_ids(PACKING_TOKENIZER, [row[1] or "" for row in rows])
    ):
        for start in range(0, len(token_ids) + 1, capacity):
            expected[
                row[0],
                start,
                len(token_ids) + 1,
                *[*token_ids, 2][start : start + capacity],
            ] += 1
    assert actual == expected
    assert len(sequences) <= 1.02 * math.ceil(
        sum(piece.length for piece in sorted_pieces) / capacity
    )


def test_identical_pieces_are_distributed_across_shards(spark):
    pieces = make_df(
        spark, [(7, 4, "clash")] * 1000, "doc_id long, length long, row string"
    )
    packed = packing.pack_pieces(pieces, 8, pieces_per_shard=100).collect()
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == 1000
    assert max(Counter(piece.sequence_id >> 32 for piece in packed).values()) < 150
