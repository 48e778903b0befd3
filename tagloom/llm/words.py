"""Split batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.arrays import lengths_to_bounds
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Translation tables for ``bytes.translate`` that map every separator to a space.
WHITESPACE_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
WHITESPACE_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
PUNCTUATION_LOWERCASE_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()


@dataclass(frozen=True)
class WordBuffer:
    """The words of several texts in one buffer, each word followed by a single space.

    ``offsets`` holds each word's byte offsets in ``data``; ``bounds`` holds each text's word offsets.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> WordBuffer:
        """Split UTF-8 texts into words using one of the translation tables above."""
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        return cls(
            data[in_word | prev_in_word].tobytes(),
            lengths_to_bounds(ends - starts + 1),
            np.searchsorted(
                starts, lengths_to_bounds([len(text) + 1 for text in texts])
            ),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text(self, index: int) -> bytes:
        """Return the words of the text at ``index``, each with its trailing space."""
        return self.data[
            self.offsets[self.bounds[index]] : self.offsets[self.bounds[index + 1]]
        ]

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is missing."""
        return pc.index_in(self.spellings(), vocabulary).fill_null(-1).to_numpy()
