"""NumPy helpers for ragged arrays and multi-column sorting."""

from collections.abc import Sequence

import numpy as np

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    run_starts = np.zeros(len(columns[0]), bool)
    run_starts[:1] = True
    for column in columns:
        run_starts[1:] |= column[1:] != column[:-1]
    return run_starts


def duplicate_mask(run_starts: np.ndarray) -> np.ndarray:
    """Return a mask marking all rows in runs of two or more, given the run-start mask."""
    return ~(run_starts & np.roll(run_starts, -1))


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative keys.

    Packs each key with its index if both fit, as sorting values is 10x as fast as ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        return np.argsort(keys)
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows lexicographically by non-negative columns.

    Uses a radix sort. Each digit is packed into one word with its row index and sorted by value.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    digit_bits = 64 - n_rows.bit_length()
    digits = [np.zeros(n_rows, np.uint64)]
    used_bits = 0
    for column in (
        np.asarray(col, np.int64).view(np.uint64) for col in reversed(columns)
    ):
        digits[-1] |= column << index_bits + used_bits
        shift = digit_bits - used_bits
        used_bits = used_bits + int(column.max(initial=0)).bit_length()
        while used_bits > digit_bits:
            digits.append(column >> shift << index_bits)
            shift = shift + digit_bits
            used_bits = used_bits - digit_bits

    row_indices = np.arange(n_rows, dtype=np.uint64)
    order = None
    for digit in digits:
        if digit is digits[-1] and used_bits <= 16:
            # NumPy sorts 16-bit integers in linear time.
            digit_order = np.argsort(
                _take((digit >> index_bits).astype(np.uint16), order), kind="stable"
            )
        else:
            packed = _take(digit, order)
            packed |= row_indices
            packed.sort()
            packed &= (1 << index_bits) - 1
            digit_order = packed.view(np.int64)
        order = digit_order if order is None else _take(order, digit_order)
    return order


def _take(values: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    # Indices are always in range; mode="wrap" is only there to skip the bounds check.
    return values.copy() if indices is None else values.take(indices, mode="wrap")


def argsort_with_run_starts(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``radix_argsort`` indices and the run-start mask of the sorted rows."""
    order = radix_argsort(*columns)
    return order, run_start_mask(*[_take(column, order) for column in columns])


def unique_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and the inverse indices.

    An initial sort by hash removes nearly all duplicates, leaving fewer rows to sort by value.
    """
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += np.asarray(column, np.int64).view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    hashes >>= len(hashes).bit_length() + 1
    candidates, hash_inverse = _drop_adjacent_duplicates(
        columns, fast_argsort(hashes.view(np.int64))
    )
    distinct, value_inverse = _drop_adjacent_duplicates(
        candidates, radix_argsort(*candidates)
    )
    return distinct, _take(value_inverse, hash_inverse)


def _drop_adjacent_duplicates(
    columns: Sequence[np.ndarray], order: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    columns = [_take(column, order) for column in columns]
    run_starts = run_start_mask(*columns)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(run_starts, dtype=np.int32) - 1
    start_indices = np.flatnonzero(run_starts)
    return [_take(column, start_indices) for column in columns], inverse


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each non-negative key."""
    order = fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def composite_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Combine non-negative columns into one integer key per row, preserving order and equality."""
    keys = first_column.astype(np.int64)
    for column in other_columns:
        if _domain_size(keys) * _domain_size(column) >> 63:
            keys = dense_ranks(keys)
        if _domain_size(keys) * _domain_size(column) >> 63:
            column = dense_ranks(column)
        keys = keys * _domain_size(column) + column
    return keys


def _domain_size(values: np.ndarray) -> int:
    return int(values.max(initial=0)) + 1


def eight_byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of all sliding eight-byte windows as big-endian integers."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
