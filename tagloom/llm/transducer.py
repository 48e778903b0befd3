"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the text read since the last token boundary that no later input can change. A transition
consumes one character and outputs the number of tokens it finalizes.

Compilation relies on one property of byte-pair encoding: the text on each side of a token boundary
encodes independently. For any continuation, a token starts either at the end of the current text
or at a suffix that is a proper prefix of a piece. Encoding the text up to each of these candidate
boundaries and taking the common prefix therefore gives the finalized tokens.

The full transducer has far more states than any corpus visits, so each transition is compiled on
first use, as in a lazy DFA regex engine.
"""

from __future__ import annotations

import math
from os.path import commonprefix

import numpy as np
from sentencepiece import SentencePieceProcessor

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

START = 0
# Sentinel outside the Unicode range. It flushes pending text and resets to the start state.
END = 0x110000
MAX_TRANSITIONS = 1_000_000

_SPACE_MARK = "▁"
_SYMBOL_BITS = 21
_COUNT_BITS = 24
_SLOT_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CountingTransducer:
    """Counts tokens in many sequences at once, building its transition table lazily."""

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(len(piece))
        }
        self._slots = None

    @staticmethod
    def symbols_of(text: str) -> np.ndarray:
        """Convert text to input code points, prepending a space unless the text is empty."""
        normalized = " " + text.replace(_SPACE_MARK, " ") if text else ""
        return np.frombuffer(normalized.encode("utf-32-le"), "<i4")

    def make_room(self) -> None:
        """Reset the transition table if it is missing or too large, invalidating old states."""
        if self._slots is None or len(self._transitions) > MAX_TRANSITIONS:
            self._pending, self._states = [""], {"": START}
            self._transitions, self._encodings = {}, {}
            # Direct-mapped (key, value) cache of recent transitions, for vectorized lookups.
            self._slots = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``symbols`` from its state; return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states << _SYMBOL_BITS | row
            slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - _SLOT_BITS).view(
                np.int64
            )
            cached_keys, values = self._slots.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                values[misses] = list(map(self._transition, keys[misses].tolist()))
                self._slots[slots[misses]] = np.column_stack(
                    [keys[misses], values[misses]]
                )
            states = values >> _COUNT_BITS
            counts += values & (1 << _COUNT_BITS) - 1
        return states, counts

    def _transition(self, key: int) -> int:
        value = self._transitions.get(key)
        if value is None:
            state, symbol = divmod(key, 1 << _SYMBOL_BITS)
            pending, emitted = self._compile(self._pending[state], symbol)
            if pending not in self._states:
                self._states[pending] = len(self._pending)
                self._pending.append(pending)
            value = self._transitions[key] = (
                self._states[pending] << _COUNT_BITS | emitted
            )
        return value

    def _compile(self, pending: str, symbol: int) -> tuple[str, int]:
        """Consume one symbol and return the pending text and the number of finalized tokens."""
        if symbol == END:
            text, boundaries = pending, [len(pending)]
        else:
            text = pending + chr(symbol)
            boundaries = [
                pos for pos in range(len(text) + 1) if text[pos:] in self._beginnings
            ]
        emitted = 0
        for length in commonprefix(
            [self._token_lengths(text[:pos]) for pos in boundaries]
        ):
            token, text = text[:length], text[length:]
            # An out-of-vocabulary character falls back to one token per byte.
            emitted += 1 if token in self._scores else len(token.encode())
        return text, emitted

    def _token_lengths(self, text: str) -> bytes:
        """Return token lengths after all BPE merges (highest score first, leftmost on ties)."""
        if text not in self._encodings:
            get_score, no_merge = self._scores.get, -math.inf
            parts = list(text)
            merge_scores = [
                get_score(left + right, no_merge)
                for left, right in zip(parts, parts[1:])
            ]
            while merge_scores and (best_score := max(merge_scores)) > no_merge:
                pos = merge_scores.index(best_score)
                parts[pos] += parts.pop(pos + 1)
                del merge_scores[pos]
                if pos > 0:
                    merge_scores[pos - 1] = get_score(
                        parts[pos - 1] + parts[pos], no_merge
                    )
                if pos < len(merge_scores):
                    merge_scores[pos] = get_score(parts[pos] + parts[pos + 1], no_merge)
            self._encodings[text] = bytes(map(len, parts))
        return self._encodings[text]
