"""Lossless subword tokenization using frequent words, subword pieces and byte fallback.

Words and pieces are selected by frequency over all distinct texts. An out-of-vocabulary word is
split left to right by greedy longest match, so no two words have the same token sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tagloom.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tagloom.llm.corpus import CachedBroadcast, iter_text_slices
from tagloom.llm.words import WHITESPACE_LOWERCASE_TABLE, WordBuffer
from tagloom.scratch import ScratchTable, as_scratch_table
from tagloom.workers import coalesce_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Longer words are split into chunks of this size, which are tokenized in parallel.
CHUNK_BYTES = 64

_N_BYTES = 256
_PIECE_BYTES = 4
_COUNTING_SLICE_BYTES = 8 * 1024 * 1024
_COUNTING_ROWS = 50_000


@dataclass(frozen=True)
class SubwordVocabulary:
    """Vocabulary that assigns token IDs to bytes, ``pieces`` and whole ``words``, in that order.

    ``longer`` is a transition table from a byte or piece and the next byte to the extended piece.
    If no such piece exists, it maps to the next byte itself.
    """

    pieces: Sequence[bytes]
    words: pa.Array
    longer: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes], words: Sequence[bytes]) -> SubwordVocabulary:
        """Build a vocabulary. Each piece must extend a byte or another piece by one byte."""
        ids = {bytes([code]): code for code in range(_N_BYTES)}
        ids |= {piece: piece_id for piece_id, piece in enumerate(pieces, _N_BYTES)}
        transitions = np.tile(np.arange(_N_BYTES, dtype=np.int32), (len(ids), 1))
        for piece in pieces:
            transitions[ids[piece[:-1]], piece[-1]] = ids[piece]
        return cls(pieces, pa.array(words, pa.large_binary()), transitions)

    def __len__(self) -> int:
        return len(self.longer) + len(self.words)

    def split(self, words: WordBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a word buffer like ``spell``, encoding each distinct word only once."""
        word_ids, distinct_words = words.numbered()
        tokens, bounds = self.spell(distinct_words)
        lengths = np.diff(bounds).take(word_ids)
        return tokens.take(
            concat_ranges(bounds.take(word_ids), lengths)
        ), lengths_to_bounds(lengths)

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, returning the flattened token IDs and each word's offsets into them."""
        data, offsets = _to_byte_buffer(words)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        is_oov = word_ids < 0
        tokens = data.astype(np.int32)
        pos, ends = _split_into_chunks(offsets[:-1][is_oov], offsets[1:][is_oov])
        # Sort by descending length so the active chunks are always a prefix of the array.
        lengths = (ends - pos).astype(np.int16)
        pos = pos.take((-lengths).argsort(kind="stable"))
        current = tokens.take(pos)
        for n_active in len(pos) - np.bincount(lengths).cumsum()[1:-1]:
            pos = pos[:n_active] + 1
            tokens[pos] = current = self.longer.take(
                current[:n_active] * _N_BYTES + data.take(pos)
            )
        # A token ends where the next byte starts a new token.
        is_token_end = np.roll(tokens < _N_BYTES, -1) & np.repeat(
            is_oov, np.diff(offsets)
        )
        last_pos = offsets[1:][~is_oov] - 1
        tokens[last_pos], is_token_end[last_pos] = (
            len(self.longer) + word_ids[~is_oov],
            True,
        )
        return tokens[is_token_end], lengths_to_bounds(
            segment_sums(is_token_end, offsets)
        )


def learn_vocabulary(
    texts: DataFrame, n_words: int, n_pieces: int
) -> tuple[SubwordVocabulary, np.ndarray]:
    """Learn a vocabulary and its token frequencies from the deduplicated ``text`` column."""
    word_counts = ScratchTable(
        _totals(texts.distinct().mapInArrow(_count_words, "key binary, n long"))
    )
    words = _top_k_by_count(word_counts.rows, n_words)
    oov_words = word_counts.rows.join(F.broadcast(words), "key", "left_anti")
    pieces = _top_k_by_count(
        _totals(oov_words.mapInArrow(_count_pieces, "key long, n long")), n_pieces
    )
    vocabulary = SubwordVocabulary.of(
        [
            key.to_bytes(_PIECE_BYTES + 1).lstrip(b"\0")[1:]
            for key in _collect_keys_by_count(pieces)
        ],
        [bytes(key) for key in _collect_keys_by_count(words)],
    )
    broadcast = CachedBroadcast(texts.sparkSession, vocabulary)

    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_words, frequencies in _iter_word_counts(batches):
            ids, bounds = broadcast.get().spell(batch_words)
            yield from _sum_by_key(
                ids.astype(np.int64), np.repeat(frequencies, np.diff(bounds))
            )

    token_totals = _totals(
        word_counts.rows.mapInArrow(count_token_ids, "key long, n long")
    ).toArrow()
    word_counts.remove()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[token_totals["key"].to_numpy()] = token_totals["n"].to_numpy()
    return vocabulary, counts


def _to_byte_buffer(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_chunks(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = -((starts - ends) // CHUNK_BYTES)
    chunk_starts = np.repeat(starts, counts) + CHUNK_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    return chunk_starts, np.minimum(chunk_starts + CHUNK_BYTES, np.repeat(ends, counts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches, _COUNTING_SLICE_BYTES):
        ids, distinct_words = WordBuffer.of(
            texts, WHITESPACE_LOWERCASE_TABLE
        ).numbered()
        yield pa.record_batch(
            {"key": distinct_words.cast(pa.binary()), "n": np.bincount(ids)}
        )


def _iter_word_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for chunk in coalesce_batches(batches, _COUNTING_ROWS):
        combined = chunk.rename_columns(["text", "n"]).combine_chunks().to_batches()
        for rows, _ in iter_text_slices(combined):
            yield rows["text"].cast(pa.large_binary()), rows["n"].to_numpy()


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count byte n-grams, each packed into an integer key with a leading 1 bit.

    Sorting by descending count and then by key therefore puts a piece's prefixes before it.
    """
    for words, counts in _iter_word_counts(batches):
        data, offsets = _to_byte_buffer(words)
        pos = np.arange(len(data))
        word_ids = bounds_to_segment_ids(offsets)
        keys = data.astype(np.int64) | 1 << 8
        for _ in range(1, _PIECE_BYTES):
            has_next = pos + 1 < offsets[word_ids + 1]
            pos = pos[has_next] + 1
            word_ids = word_ids[has_next]
            keys = keys[has_next] << 8 | data[pos]
            yield from _sum_by_key(keys, counts[word_ids])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
    groups = pa.table({"key": keys, "n": counts}).group_by("key", use_threads=False)
    sums = groups.aggregate([("n", "sum")]).select(["key", "n_sum"])
    return sums.rename_columns(["key", "n"]).to_batches()


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _top_k_by_count(counts: DataFrame, k: int) -> DataFrame:
    # Collecting directly would fetch the top k of every partition, not just the global top k.
    return as_scratch_table(counts.orderBy(desc("n"), "key").limit(k))


def _collect_keys_by_count(counts: DataFrame) -> list:
    return [
        row.key for row in sorted(counts.collect(), key=lambda row: (-row.n, row.key))
    ]
