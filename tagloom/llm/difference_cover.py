"""Distributed suffix sorting with the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. The triples at the *sampled* positions, 1 and 2 modulo 3, are sorted and named by their ranks.
2. The names form a text of two thirds the length, whose suffixes are ranked recursively.
3. The unsampled suffixes are merged in. Any two suffixes both reach sampled positions at a common
   offset of at most two symbols, so two symbols and one rank decide every comparison.

The text is split into blocks, and a suffix ends at its block boundary. Every sort spans all blocks,
so names and ranks are global. The recursion stops once the order is determined to the requested
depth. The top-level merge is not materialized: suffixes are range-partitioned and merged within
each partition.

A symbol is six bytes, which saves two levels of recursion. A block is read once from each of the
six offsets, so that every byte still starts a suffix.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tagloom.llm.arrays import (
    eight_byte_windows,
    radix_argsort,
    concat_ranges,
    fast_argsort,
)
from tagloom.llm.number_codec import unpack
from tagloom.llm.sample_sort import SortSpec, sort_blocks
from tagloom.scratch import ScratchTable
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_SYMBOL_BYTES = 6
MIN_DEPTH = 2 * _SYMBOL_BYTES
# The number of bytes after which the pattern of sampled positions repeats.
PERIOD = 3 * _SYMBOL_BYTES

_Reader = Callable[[dict], np.ndarray]


@dataclass(frozen=True)
class _BlockedText:
    """A text of about ``size`` symbols, split into zero-terminated blocks. Symbols start at 1."""

    blocks: DataFrame
    symbols_of: _Reader
    size: int


def rank_sampled_suffixes(
    blocks: DataFrame, n_bytes: int, depth: int, range_size: int
) -> ScratchTable:
    """Materialize ``blocks`` with the ``ranks`` of the sampled suffixes of their binary ``text``.

    ``block`` is a unique zero-based ID. A suffix ranks lower if its first ``depth`` bytes sort
    lower. ``offsets`` and ``lengths`` locate the strings within the text; the ranks are used to
    merge suffixes with at least ``depth`` bytes left in their string. Each task sorts
    ``range_size`` tuples at a time.
    """
    n_symbols = math.ceil(depth / _SYMBOL_BYTES)
    # The length must be a multiple of 3 at every level of the recursion.
    alignment = 3
    while 3 * alignment < n_symbols:
        alignment *= 3

    def get_padded_size(block: dict) -> int:
        return (
            _SYMBOL_BYTES
            * alignment
            * math.ceil((block["size"] / _SYMBOL_BYTES + 1) / alignment)
        )

    def read_symbols(block: dict) -> np.ndarray:
        windows = eight_byte_windows(
            block["text"].ljust(get_padded_size(block) + 7, b"\0")
        )
        return _leading_symbols(_reorder_by_offset(windows))

    def build_required_mask(block: dict) -> np.ndarray:
        mask = np.zeros(get_padded_size(block), bool)
        mask[
            concat_ranges(block["offsets"], block["lengths"] - depth + MIN_DEPTH + 1)
        ] = True
        return _take_sampled(_reorder_by_offset(mask))

    text_df = blocks.selectExpr(
        "block", "text", "offsets", "lengths", "length(text) AS size"
    )
    return _rank_sampled_suffixes(
        _BlockedText(text_df, read_symbols, n_bytes),
        n_symbols,
        range_size,
        blocks,
        build_required_mask,
    )


class DifferenceCoverBlock:
    """A byte-indexed view of one block from ``rank_sampled_suffixes``.

    Positions with residue 1 or 2 are sampled.
    """

    def __init__(self, block: dict):
        sampled_ranks = unpack(block["ranks"]).reshape(2 * _SYMBOL_BYTES, -1)
        self._ranks = np.pad(sampled_ranks, ((_SYMBOL_BYTES, 0), (0, 0))).T.ravel()
        self._windows = eight_byte_windows(block["text"])
        residue_pattern = np.arange(3, dtype=np.uint8).repeat(_SYMBOL_BYTES)
        self.residues = np.tile(residue_pattern, sampled_ranks.shape[1])

    def in_order(self, starts: np.ndarray, residue: int) -> np.ndarray:
        """Return ``starts`` in suffix order. All positions must have the given residue."""
        if residue:
            return starts[fast_argsort(self._ranks[starts])]
        sort_key = (
            _leading_symbols(self._windows[starts]),
            self._ranks[starts + _SYMBOL_BYTES],
        )
        return starts[radix_argsort(*sort_key)]

    def ranks_ahead(self, starts: np.ndarray, residue: int) -> list[np.ndarray]:
        """Return the ranks at the two sampled positions in each suffix's first three symbols."""
        offsets = [offset for offset in range(3) if (residue + offset) % 3]
        return [self._ranks[starts + offset * _SYMBOL_BYTES] for offset in offsets]


def argsort_suffixes(
    prefixes: bytes,
    residues: np.ndarray,
    first_ranks: np.ndarray,
    second_ranks: np.ndarray,
) -> np.ndarray:
    """Return the indices that sort suffixes across blocks, given residues and ``ranks_ahead``.

    ``prefixes`` holds a fixed-width prefix of each suffix; only its first two symbols are read.
    """
    windows = eight_byte_windows(prefixes + bytes(2))
    width = len(prefixes) // len(residues)
    symbol_0, symbol_1 = (
        _leading_symbols(windows[offset::width]) for offset in (0, _SYMBOL_BYTES)
    )
    sampled_ranks = first_ranks * (residues > 0)
    sort_keys = {
        1: (symbol_0, np.where(residues, second_ranks, first_ranks)),
        2: (symbol_0, symbol_1, second_ranks),
    }
    # Insert each unsampled suffix after the greatest sampled suffix that does not exceed it.
    ranks = sampled_ranks.copy()
    tiebreakers = np.zeros_like(sampled_ranks)
    for residue, sort_key in sort_keys.items():
        indices = np.flatnonzero(residues != 3 - residue)
        order = indices[radix_argsort(*[column[indices] for column in sort_key])]
        unsampled_pos = np.flatnonzero(residues[order] == 0)
        prev_ranks = np.maximum.accumulate(sampled_ranks[order])[unsampled_pos]
        unsampled = order[unsampled_pos]
        ranks[unsampled], tiebreakers[unsampled] = (
            np.maximum(ranks[unsampled], prev_ranks),
            unsampled_pos + 1,
        )
    return radix_argsort(ranks - ranks.min(), tiebreakers)


def _rank_sampled_suffixes(
    text: _BlockedText,
    depth: int,
    range_size: int,
    base_df: DataFrame,
    mask_fn: _Reader,
) -> ScratchTable:
    """Materialize ``base_df`` with the sampled suffixes' ranks by their first ``depth`` symbols."""
    symbols_of = text.symbols_of

    def build_triples(block: dict) -> list[list[np.ndarray]]:
        return [[_take_sampled(column) for column in _prefixes(symbols_of(block), 3)]]

    n_sampled = math.ceil(2 * text.size / 3)
    metadata_df = text.blocks.drop("text", "names")
    naming_spec = SortSpec(build_triples, [[0]], lambda block, counts: counts[0] + 1)
    names_table = sort_blocks(
        text.blocks, naming_spec, n_sampled, range_size, metadata_df, "names"
    )
    reduced_text = _BlockedText(
        names_table.rows, lambda block: unpack(block["names"]), n_sampled
    )
    sampled_table = _rank_suffixes(
        reduced_text, math.ceil(depth / 3), range_size, base_df, mask_fn
    )
    names_table.remove()
    return sampled_table


def _rank_suffixes(
    text: _BlockedText,
    depth: int,
    range_size: int,
    base_df: DataFrame,
    mask_fn: _Reader,
) -> ScratchTable:
    """Materialize ``base_df`` with the suffixes' ranks by their first ``depth`` symbols.

    Ranks are only guaranteed for the suffixes selected by ``mask_fn``.
    """
    symbols_of = text.symbols_of

    def build_prefix_keys(block: dict) -> list[list[np.ndarray]]:
        mask = mask_fn(block)
        return [[column * mask for column in _prefixes(symbols_of(block), depth)]]

    if depth <= 3:
        sort_spec = SortSpec(
            build_prefix_keys, [[0]], lambda block, counts: counts[0] + 1
        )
        return sort_blocks(
            text.blocks, sort_spec, text.size, range_size, base_df, "ranks"
        )
    sampled_table = _rank_sampled_suffixes(
        text, depth, range_size, text.blocks, lambda block: True
    )
    merge_keys = partial(_merge_keys, text.symbols_of)
    merge_spec = SortSpec(
        merge_keys, [[0, 1], [0], [3], [2]], _merged_ranks, finish_reads=["ranks"]
    )
    ranked_table = sort_blocks(
        sampled_table.rows, merge_spec, 4 * text.size // 3, range_size, base_df, "ranks"
    )
    sampled_table.remove()
    return ranked_table


def _leading_symbols(windows: np.ndarray) -> np.ndarray:
    return (windows >> 64 - 8 * _SYMBOL_BYTES).view(np.int64) + 1


def _reorder_by_offset(values: np.ndarray) -> np.ndarray:
    """Reorder per-byte values so they are grouped by byte offset within a symbol."""
    return values.reshape(-1, _SYMBOL_BYTES).T.ravel()


def _take_sampled(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _prefixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(symbols, (0, depth - 1)), depth).T


def _merge_keys(symbols_of: _Reader, block: dict) -> list[list[np.ndarray]]:
    """Build the sort keys that compare positions 0 and 1 modulo 3, then those for 0 and 2."""
    symbol_0, symbol_1, symbol_2 = symbols_of(block).reshape(-1, 3).T.copy()
    rank_1, rank_2 = unpack(block["ranks"]).reshape(2, -1)
    symbol_3 = np.append(symbol_0[1:], 0)
    rank_4 = np.append(rank_1[1:], 0)
    padding = np.zeros_like(symbol_0)
    return [
        [padding, symbol_0, rank_1],
        [padding, symbol_1, rank_2],
        [symbol_0, symbol_1, rank_2],
        [symbol_2, symbol_3, rank_4],
    ]


def _merged_ranks(block: dict, counts: list[np.ndarray]) -> np.ndarray:
    """Compute the combined ranks of sampled and unsampled suffixes.

    A sampled suffix's rank increases by the number of smaller unsampled suffixes. An unsampled
    suffix is ranked by counting all smaller suffixes.
    """
    below_0, zeros_below_1, twos_below_0, zeros_below_2 = counts
    rank_1, rank_2 = unpack(block["ranks"]).reshape(2, -1)
    merged = [
        below_0 + twos_below_0 + 1,
        rank_1 + zeros_below_1,
        rank_2 + zeros_below_2,
    ]
    return np.column_stack(merged).ravel()
