"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Texts are split into fixed-length chunks, ignoring word boundaries, and processed in parallel.
A chunk's *state map* maps each possible entry state to an exit state and a token count. Maps
compose associatively, so a parallel prefix scan gives the running count after every chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tagloom.llm.arrays import lengths_to_bounds
from tagloom.llm.corpus import CachedBroadcast, annotate
from tagloom.llm.transducer import END, START, CountingTransducer
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_CHARS = 256

# No piece has more characters than this, so any span of this length contains a token boundary.
_WARMUP_LENGTH = 16
_MAX_SPECULATIVE_ROUNDS = 4
_STATE_BITS = 32
_PROBE_TEXTS = (
    "",
    " ",
    "  two  spaces \n",
    "ﬁne ① \U00013000 <s>",
    "unbelievably, 1234",
)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_bytes``, ``n_tokens`` and ``running_tokens``.

    ``n_tokens`` matches SentencePiece without BOS and EOS tokens, and is 0 for a null or empty
    text. ``running_tokens`` is the cumulative count of finalized tokens after each chunk, which
    shows where a long text reaches a token budget. The model must be BPE with byte fallback and no
    normalization.
    """
    model = SentencePieceProcessor(model_file=model_path)
    transducer = CountingTransducer(model)
    broadcast = CachedBroadcast(docs.sparkSession, transducer)
    _, counts, _ = count_batch_tokens(
        transducer, [probe.encode() for probe in _PROBE_TEXTS], chunk_chars
    )
    if counts.tolist() != [len(model.encode(probe)) for probe in _PROBE_TEXTS]:
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    schema = "n_bytes long, n_tokens long, running_tokens array<long>"
    return annotate(
        docs,
        lambda texts: count_batch_tokens(broadcast.get(), texts, chunk_chars),
        schema,
        keep_cols,
    )


def count_batch_tokens(
    transducer: CountingTransducer, texts: list[bytes], chunk_chars: int
) -> tuple:
    """Return the byte count, token count and running token counts of each UTF-8 text."""
    transducer.make_room()
    sequences = [transducer.symbols_of(text.decode(errors="replace")) for text in texts]
    # At least one end symbol follows each text, so the next text begins in the start state.
    bounds = lengths_to_bounds(
        [len(symbols) // chunk_chars + 1 for symbols in sequences]
    )
    stream = np.full(bounds[-1] * chunk_chars, END, np.int32)
    for offset, symbols in zip(bounds * chunk_chars, sequences):
        stream[offset : offset + len(symbols)] = symbols

    running_counts = _prefix_scan(
        *_build_state_maps(transducer, stream.reshape(-1, chunk_chars).T.copy())
    )
    token_offsets = np.append(0, running_counts)[bounds]
    running_counts -= np.repeat(token_offsets[:-1], np.diff(bounds))
    return (
        list(map(len, texts)),
        np.diff(token_offsets),
        pa.ListArray.from_arrays(bounds, running_counts),
    )


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the token count for each chunk and entry state.

    Within a chunk, entries are sorted by state.
    """
    transitions = _chunk_transitions(transducer, chunks)
    entries, exits, emitted = transitions[:, np.argsort(transitions[0])]

    def get_entry_indices(keys: np.ndarray) -> np.ndarray:
        return entries.searchsorted(keys) - entries.searchsorted(
            keys >> _STATE_BITS << _STATE_BITS
        )

    chunk_ids = entries >> _STATE_BITS
    indices = get_entry_indices(entries)
    targets, counts = np.zeros((2, chunks.shape[1], indices.max() + 1), np.int64)
    targets[chunk_ids, indices], counts[chunk_ids, indices] = (
        get_entry_indices(exits),
        emitted,
    )
    return targets, counts


def _chunk_transitions(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Return rows of entry keys, exit keys and token counts. A key packs a chunk ID and a state.

    Each chunk's first entry state is predicted from a short warm-up. Entries are then added until
    every exit of one chunk is an entry of the next, so a misprediction affects speed but not
    correctness. In a long run of one character, a misprediction propagates from chunk to chunk. If
    it persists, warm-ups from every possible token start resolve the whole run at once.
    """
    n_chunks = chunks.shape[1]

    def pack_exit_keys(chunk_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        return (chunk_ids + 1) % n_chunks << _STATE_BITS | states

    def predict_entries(warmup_length: int) -> np.ndarray:
        states, _ = transducer.run(np.full(n_chunks, START), chunks[-warmup_length:])
        return pack_exit_keys(np.arange(n_chunks), states)

    transitions = np.empty((3, 0), np.int64)
    entries = predict_entries(_WARMUP_LENGTH)
    for attempt in count(1):
        chunk_ids, states = np.divmod(entries, 1 << _STATE_BITS)
        states, emitted = transducer.run(states, chunks.take(chunk_ids, 1))
        exits = pack_exit_keys(chunk_ids, states)
        transitions = np.hstack([transitions, [entries, exits, emitted]])
        entries = np.setdiff1d(exits, transitions[0])
        if not len(entries):
            return transitions
        if attempt == _MAX_SPECULATIVE_ROUNDS:
            candidates = map(
                predict_entries, range(2 * _WARMUP_LENGTH, 3 * _WARMUP_LENGTH)
            )
            entries = np.setdiff1d(
                np.concatenate([entries, *candidates]), transitions[0]
            )


def _prefix_scan(targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the running token count after each chunk by composing maps at doubling strides."""
    stride = 1
    while stride < len(targets):
        left_targets = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], left_targets, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], left_targets, axis=1)
        stride *= 2
    return counts[:, 0].copy()
