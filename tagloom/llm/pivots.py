"""Find all pairs of 64-bit fingerprints within a small Hamming distance using pivot filtering.

A distance table holds each fingerprint's distances to 64 fixed pivots. By the triangle inequality,
two fingerprints within ``radius`` bits differ by at most ``radius`` in every coordinate. Pairs are
pruned by their largest coordinate difference, and only the remaining candidates are compared
bitwise.

The table also provides the blocking keys. Pivot 0 is zero, and each of the 16 four-bit bands has
three pivots of its own. Relative to pivot 0, a band's coordinates depend only on that band. A near
pair differs in at most ``radius`` bands, so it shares a *cell*: a bucket keyed by the coordinates
of all bands except some *free* (wildcard) ones. An oversized cell is split into cells with fewer
free bands. A band's three coordinates determine its bits, so splitting always terminates with
bounded cell sizes and no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tagloom.llm.arrays import lengths_to_bounds, bounds_to_segment_ids
from tagloom.scratch import as_scratch_table, broadcast_if_small
from tagloom.workers import split_batches, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_RADIUS = 3
MAX_CELL_SIZE = 512

_ZONES = range(16)
_ZONE_PATTERNS = (0b1011, 0b1101, 0b1110)
_CELLS_PER_SWEEP = 512

PIVOTS = np.array(
    [0] + [pattern << 4 * band for band in _ZONES for pattern in _ZONE_PATTERNS]
    # Rows of a Hadamard matrix: dense pivots with a pairwise Hamming distance of 32.
    + [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(5, 64, 4)
    ],
    np.uint64,
).view(np.int64)


def compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its Hamming ``distances`` to the pivots."""
    distance_exprs = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS
    )
    return fingerprints.selectExpr(
        "fingerprint", f"array({distance_exprs}) AS distances"
    )


def find_near_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return pairs of distinct fingerprints within ``radius`` bits, with ``one`` < ``other``.

    Pairs are not deduplicated: each appears once per shared cell.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the bit distance must lie between 0 and {MAX_RADIUS}")
    masks = {(1 << len(_ZONES)) - 1}
    pending_df = as_scratch_table(compute_pivot_distances(fingerprints)).withColumn(
        "free", lit(*masks)
    )
    assigned_dfs = []
    while True:
        splits = {mask: _covering_subsets(mask, radius) for mask in masks}
        masks = {mask for submasks in splits.values() for mask in submasks}
        submask_map = create_map(
            *[lit(part) for entry in splits.items() for part in entry]
        )
        exploded_df = pending_df.withColumn("free", explode(submask_map[col("free")]))
        if assigned_dfs:
            exploded_df = as_scratch_table(exploded_df.distinct())
        exploded_df = exploded_df.withColumn("cell", _cell_key())
        is_oversized = (col("count") > MAX_CELL_SIZE) & (bit_count("free") > radius)
        sizes_df = exploded_df.groupBy("cell", "free").count().filter(col("count") > 1)
        cells_df = broadcast_if_small(
            sizes_df.select("cell", "free", is_oversized.alias("crowded"))
        )
        exploded_df = exploded_df.join(cells_df, ["cell", "free"])
        assigned_dfs.append(exploded_df.filter(~col("crowded")))
        if cells_df.filter("crowded").isEmpty():
            break
        pending_df = exploded_df.filter("crowded").select(
            "fingerprint", "distances", "free"
        )

    members = collect_list(struct("fingerprint", "distances")).alias("members")
    cells_df = reduce(DataFrame.unionByName, assigned_dfs).groupBy("cell").agg(members)
    return cells_df.mapInArrow(
        partial(_sweep_cells, radius=radius), "one long, other long"
    )


def _covering_subsets(free_mask: int, radius: int) -> list[int]:
    """Return submasks such that every set of ``radius`` free bands is covered by at least one."""
    band_bits = [1 << band for band in _ZONES if free_mask >> band & 1]
    n_parts = min(radius + 2, len(band_bits))
    parts = [sum(band_bits[start::n_parts]) for start in range(n_parts)]
    return [sum(subset) for subset in combinations(parts, radius)]


def _cell_key() -> Column:
    def build_band_hash_expr(band: int) -> str:
        pivot_indices = range(1 + 3 * band, 4 + 3 * band)
        relative_distances = ", ".join(
            f"distances[{idx}] - distances[0]" for idx in pivot_indices
        )
        return f"if(free & {1 << band} = 0, xxhash64({relative_distances}), 0)"

    return xxhash64("free", *[expr(build_band_hash_expr(band)) for band in _ZONES])


def _sweep_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Sort each cell by one pivot distance and compare the entries within ``radius`` along it."""
    for batch in split_batches(batches, _CELLS_PER_SWEEP):
        members = batch["members"].flatten()
        distances = (
            members.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
        )
        cell_ids = bounds_to_segment_ids(
            lengths_to_bounds(batch["members"].value_lengths().to_numpy())
        )
        sort_keys = cell_ids * 128 + distances[:, -1]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        distances = distances[order]
        fingerprints = members.field("fingerprint").to_numpy()[order]
        left = np.arange(len(order))
        for offset in count(1):
            left = left[left + offset < len(order)]
            left = left[sort_keys[left + offset] - sort_keys[left] <= radius]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
            ]
            smaller, larger = np.sort(
                [fingerprints[candidates], fingerprints[candidates + offset]], axis=0
            )
            is_near = np.bitwise_count((smaller ^ larger).view(np.uint64)) <= radius
            if is_near.any():
                yield pa.record_batch(
                    {"one": smaller[is_near], "other": larger[is_near]}
                )
