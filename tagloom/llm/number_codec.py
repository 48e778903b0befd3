"""Compact encoding of 64-bit integer arrays for shuffles and table storage.

Each column is split into the minimum number of byte planes, which are then compressed with zstd.
For mostly increasing values, ``ascending`` stores the much smaller zigzag-encoded deltas instead.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from tagloom.llm.arrays import lengths_to_bounds
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def compress_runs(array: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
    """Compress each run along the array's last axis, favoring speed over compression ratio."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=8, window_log=17
    )
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    runs = (
        np.ascontiguousarray(array[..., start:end]) for start, end in pairwise(bounds)
    )
    return [compress(run.ravel().view(np.uint8)) for run in runs]


def decompress_runs(runs: Sequence[bytes]) -> list[bytes]:
    """Decompress runs produced by ``compress_runs`` into raw bytes."""
    return list(map(zstandard.ZstdDecompressor().decompress, runs))


def pack_runs(
    columns: Sequence[np.ndarray], bounds: Sequence[int], ascending: bool = False
) -> list[bytes]:
    """Encode the rows between each pair of consecutive ``bounds`` as an independent run."""
    planes, widths = [], []
    for column in columns:
        column = np.asarray(column, np.int64)
        if ascending:
            starts = [start for start in bounds if start < len(column)]
            deltas = np.diff(column, prepend=0)
            deltas[starts] = column[starts]
            column = deltas << 1 ^ deltas >> 63
        widths.append(
            max((int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8, 1)
        )
        planes += list(np.ascontiguousarray(column, "<i8").view("8u1").T[: widths[-1]])
    header = bytes([ascending, len(widths), *widths])
    return [header + run for run in compress_runs(np.stack(planes), bounds)]


def unpack_runs(runs: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode one or more packed runs and return the concatenated columns and the run bounds."""
    ascending, n_columns = runs[0][:2]
    run_widths = [run[2 : 2 + n_columns] for run in runs]
    raw = decompress_runs([run[2 + n_columns :] for run in runs])
    bounds = lengths_to_bounds(
        [len(data) // sum(widths) for data, widths in zip(raw, run_widths)]
    )
    planes = [
        np.zeros((max(col_widths), bounds[-1]), np.uint8)
        for col_widths in zip(*run_widths)
    ]
    for data, widths, (start, end) in zip(raw, run_widths, pairwise(bounds.tolist())):
        run_planes = np.frombuffer(data, np.uint8).reshape(sum(widths), -1)
        for target, width in zip(planes, widths):
            target[:width, start:end], run_planes = (
                run_planes[:width],
                run_planes[width:],
            )

    columns = []
    for col_planes in planes:
        column = col_planes[-1].astype(np.int64)
        for plane in col_planes[-2::-1]:
            column <<= 8
            column |= plane
        if ascending:
            cumsum = lengths_to_bounds(
                (column.view(np.uint64) >> 1).view(np.int64) ^ -(column & 1)
            )
            column = cumsum[1:] - np.repeat(cumsum[bounds[:-1]], np.diff(bounds))
        columns.append(column)
    return columns, bounds


def pack(values: np.ndarray) -> bytes:
    """Encode one column as a single run."""
    return pack_runs([values], [0, len(values)])[0]


def unpack(packed: bytes) -> np.ndarray:
    """Decode a column encoded by ``pack``."""
    return unpack_runs([packed])[0][0]
