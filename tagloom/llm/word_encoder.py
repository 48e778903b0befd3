"""Encode texts with a ``tokenizers`` vocabulary, tokenizing each distinct word only once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagloom.llm.arrays import lengths_to_bounds
from tagloom.llm.words import WHITESPACE_TABLE, WordBuffer
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHE_BYTES = 48 * 1024 * 1024

_WORDS_PER_CALL = 256
_IDS = pa.large_list(pa.uint32())
_MARK = b"~ "
_COMBINING_MARKS = (b"\xcc", b"\xcd")
_STOPS = {b" .": re.compile(rb"\.(?<=[a-z]\.)"), b" ,": re.compile(rb",(?<=[a-z],)")}
_PROBE = b" It's  12 o'clock,\n\tof the day .\r\nNew YORK. "


class WordEncoder:
    """Produces the same IDs as ``tokenizers``, without special tokens, truncation or padding.

    A tokenizer that drops whitespace encodes each word independently, so the IDs of recent words
    are cached. If it also ignores case and splits off periods and commas, texts are normalized that
    way first, which leaves far fewer distinct words. Any other tokenizer receives whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = np.concatenate(
            [self._encode_whole(word) for word in _PROBE.split()]
        )
        self._drops_white_space = np.array_equal(
            per_word_ids, self._encode_whole(_PROBE)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._fragile = [
            *_COMBINING_MARKS,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._ignores_form = np.array_equal(
            per_word_ids, self._encode_whole(self._plain(_PROBE))
        )
        self._mark_ids = self._encode_whole(_MARK)
        self._cache = pa.schema({"word": pa.large_binary(), "ids": _IDS}).empty_table()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text."""
        if not self._drops_white_space:
            return list(map(self._encode_whole, texts))
        words = WordBuffer.of(
            list(map(self._plain, texts)) if self._ignores_form else texts,
            WHITESPACE_TABLE,
        )
        word_ids, distinct_words = words.numbered()
        ids = self._ids_of(distinct_words).take(word_ids)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds[1:-1]]
        )

    def _plain(self, text: bytes) -> bytes:
        """Lowercase the text and split off periods and commas, unless that could change a token."""
        normalized = text.lower()
        if any(substring in normalized for substring in self._fragile):
            return text
        for replacement, pattern in _STOPS.items():
            normalized = pattern.sub(replacement, normalized)
        return normalized

    def _encode_whole(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        [encoded] = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._cache["word"], distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        hits = self._cache.filter(indices.is_valid())
        new_entries = self._encode_words(distinct_words.take(miss_indices))
        retained_entries = self._cache if self._cache.nbytes < MAX_CACHE_BYTES else hits
        self._cache = pa.concat_tables([retained_entries, new_entries])
        ids = pa.concat_tables([hits, new_entries])["ids"].combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Table:
        """Encode words in batches, with a delimiter after each word to mark where its IDs end."""
        ids, counts = [np.empty(0, np.uint32)], []
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            delimited_ids = self._encode_whole(_MARK.join([*batch, b""]))
            is_delimiter = delimited_ids == self._mark_ids[0]
            if is_delimiter.sum() == len(batch) and len(self._mark_ids) == 1:
                ids.append(delimited_ids[~is_delimiter])
                counts += (
                    np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
                ).tolist()
            else:
                ids += map(self._encode_whole, batch)
                counts += map(len, ids[-len(batch) :])
        id_lists = pa.LargeListArray.from_arrays(
            lengths_to_bounds(counts), np.concatenate(ids)
        )
        return pa.table({"word": words, "ids": id_lists})
