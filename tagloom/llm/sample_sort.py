"""Distributed sample sort that ranks each numeric tuple by counting the smaller tuples.

Tuples are never materialized as Spark rows. They are derived from *blocks* (rows of about a million
symbols) and shuffled as compressed sorted runs. To limit skew, a block emits each distinct tuple
once with a weight, so a hot key adds only one tuple per block to its range. Ranks are returned in
the order the tuples were emitted. Each block maps them back to its original tuples using an inverse
index (its *memo*), which passes through the shuffle under a negative partition id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tagloom.llm import arrays
from tagloom.llm.number_codec import pack, pack_runs, unpack, unpack_runs
from tagloom.scratch import ScratchTable
from tagloom.workers import split_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Caps the size of the broadcast splitters. Beyond this limit, each range grows instead.
MAX_RANGES = 250_000

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class SortSpec:
    """Specifies the tuples to sort and how to post-process their ranks.

    ``lists_of`` returns a block's tuple lists in columnar form, all with the same column count.
    The rank of a tuple in list ``i`` is the number of smaller tuples in the lists ``counted[i]``
    across all blocks. ``finish`` combines the block's ``finish_reads`` columns and the per-list
    ranks into one array.
    """

    lists_of: Callable[[dict], list[Sequence[np.ndarray]]]
    counted: Sequence[Sequence[int]]
    finish: Callable[[dict, list[np.ndarray]], np.ndarray]
    finish_reads: Sequence[str] = ()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting list columns to NumPy arrays."""
    for row in split_batches(batches, 1):
        yield {
            name: (
                column.flatten().to_numpy()
                if pa.types.is_list(column.type)
                else column[0].as_py()
            )
            for name, column in zip(row.column_names, row.columns)
        }


def choose_splitters(
    blocks: DataFrame, sample_keys: Callable, n_keys: int, range_size: int
) -> Broadcast:
    """Broadcast byte-string boundaries that split all keys into ranges of about ``range_size``.

    ``sample_keys(block, sample_indices)`` returns a sample of a block's keys, where
    ``sample_indices(n)`` draws random indices below ``n``.
    """
    rate = min(_SAMPLES_PER_RANGE / max(range_size, n_keys / MAX_RANGES), 1)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys = sample_keys(
                block,
                partial(_sample_indices, np.random.default_rng(block["block"]), rate),
            )
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    keys = blocks.mapInArrow(sample_partition, "key binary").toArrow()["key"].sort()
    splitters = keys.take(np.arange(_SAMPLES_PER_RANGE, len(keys), _SAMPLES_PER_RANGE))
    return blocks.sparkSession.sparkContext.broadcast(
        np.array(splitters.to_pylist(), bytes)
    )


def _sample_indices(random: np.random.Generator, rate: float, count: int) -> np.ndarray:
    return random.choice(count, random.binomial(count, rate))


def partition_by_splitters(
    sorted_keys: np.ndarray, splitters: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys, returning the non-empty partition ids and their slice bounds."""
    bounds = np.concatenate(
        [[0], np.searchsorted(sorted_keys, splitters.value), [len(sorted_keys)]]
    )
    return np.flatnonzero(np.diff(bounds)), np.unique(bounds)


def memo_partition_id(block: dict, splitters: Broadcast) -> int:
    """Return the negative partition id for a block's pass-through metadata.

    There are as many metadata partitions as range partitions.
    """
    return ~np.random.default_rng(block["block"]).integers(len(splitters.value) + 1)


def sort_blocks(
    blocks: DataFrame,
    spec: SortSpec,
    n_tuples: int,
    range_size: int,
    target_df: DataFrame,
    output_col: str,
) -> ScratchTable:
    """Materialize ``target_df`` with each ``block``'s packed result added as ``output_col``."""

    def sample_keys(
        block: dict, sample_indices: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        samples = [
            (tuples, sample_indices(len(tuples[0]))) for tuples in spec.lists_of(block)
        ]
        return np.concatenate(
            [
                _encode_sort_keys([column[idx] for column in tuples])
                for tuples, idx in samples
            ]
        )

    splitters = choose_splitters(blocks, sample_keys, n_tuples, range_size)
    local_ranks = ScratchTable(_rank_within_ranges(blocks, spec, splitters))
    totals = np.zeros((len(splitters.value) + 1, len(spec.counted)), np.int64)
    range_totals = (
        local_ranks.rows.filter(col("part") >= 0)
        .select("part", "kind", "total")
        .distinct()
    )
    for partition_id, list_id, total in range_totals.collect():
        totals[partition_id, list_id] = total
    range_offsets = blocks.sparkSession.sparkContext.broadcast(
        np.cumsum(totals, axis=0) - totals
    )
    input_cols = ["block", *spec.finish_reads]

    def finalize_block(block_table: pa.Table, block_results: pa.Table) -> pa.Table:
        [block] = iter_rows(block_table.select(input_cols).to_batches())
        ranks = []
        for list_id, counted_lists in enumerate(spec.counted):
            runs = block_results.filter(
                block_results["kind"].to_numpy() == list_id
            ).sort_by("part")
            packed_inverse, *packed_ranks = runs["counts"].to_pylist()
            [distinct_ranks], bounds = unpack_runs(packed_ranks)
            offsets = range_offsets.value[runs["part"].to_numpy()[1:]][
                :, counted_lists
            ].sum(axis=1)
            distinct_ranks += np.repeat(offsets, np.diff(bounds))
            ranks.append(distinct_ranks.take(unpack(packed_inverse)))
        return pa.table(
            {
                "beside": block_table["beside"],
                output_col: [pack(spec.finish(block, ranks))],
            }
        )

    joined = target_df.select("block", struct("*").alias("beside"))
    if spec.finish_reads:
        joined = joined.join(blocks.select(*input_cols), "block")
    result = ScratchTable(
        joined.groupBy("block")
        .cogroup(local_ranks.rows.groupBy("block"))
        .applyInArrow(
            finalize_block,
            StructType([joined.schema["beside"]]).add(output_col, "binary"),
        )
        .select("beside.*", output_col)
    )
    local_ranks.remove()
    return result


def _encode_sort_keys(tuples: Sequence[np.ndarray]) -> np.ndarray:
    """Encode tuples as byte strings that preserve their sort order."""
    return np.stack(tuples, axis=1, dtype=">i8").view(f"S{8 * len(tuples)}").ravel()


def _rank_within_ranges(
    blocks: DataFrame, spec: SortSpec, splitters: Broadcast
) -> DataFrame:
    """Rank tuples within their range partition, returning one row per run emitted by a block."""

    def partition_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            for list_id, tuples in enumerate(spec.lists_of(block)):
                distinct_tuples, inverse = arrays.unique_rows(*tuples)
                partition_ids, bounds = partition_by_splitters(
                    _encode_sort_keys(distinct_tuples), splitters
                )
                partition_ids = np.append(
                    partition_ids, memo_partition_id(block, splitters)
                )
                yield pa.record_batch(
                    {
                        "block": np.full_like(partition_ids, block["block"]),
                        "kind": np.full_like(partition_ids, list_id),
                        "part": partition_ids,
                        "run": [
                            *pack_runs(
                                [*distinct_tuples, np.bincount(inverse)], bounds
                            ),
                            pack(inverse),
                        ],
                    }
                )

    def rank_partition(partition: pa.Table) -> pa.Table:
        routing_columns = {name: partition[name] for name in ("block", "kind", "part")}
        if partition["part"][0].as_py() < 0:
            return pa.table(
                {
                    **routing_columns,
                    "counts": partition["run"],
                    "total": [0] * len(partition),
                }
            )
        (*tuples, weights), bounds = unpack_runs(partition["run"].to_pylist())
        run_list_ids = partition["kind"].to_numpy().astype(np.int8)
        tuple_list_ids = np.repeat(run_list_ids, np.diff(bounds))
        ranks, totals = _count_smaller(tuples, weights, tuple_list_ids, spec.counted)
        packed_ranks = pack_runs([ranks], bounds, ascending=True)
        return pa.table(
            {**routing_columns, "counts": packed_ranks, "total": totals[run_list_ids]}
        )

    return (
        blocks.mapInArrow(
            partition_tuples, "block long, kind long, part long, run binary"
        )
        .groupBy("part")
        .applyInArrow(
            rank_partition,
            "block long, kind long, part long, counts binary, total long",
        )
    )


def _count_smaller(
    tuples: Sequence[np.ndarray],
    weights: np.ndarray,
    list_ids: np.ndarray,
    counted_by_list: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tuple's weighted rank and each list's total weight within one range."""
    order, is_run_start = arrays.argsort_with_run_starts(*tuples)
    weights, list_ids = weights[order], list_ids[order]
    run_start = np.maximum.accumulate(np.arange(len(order)) * is_run_start)
    prefix_sums = [
        arrays.lengths_to_bounds(weights * (list_ids == list_id))
        for list_id in range(len(counted_by_list))
    ]
    counts = np.empty_like(order)
    counts[order] = sum(
        prefix_sums[counted_id][run_start] * (list_ids == list_id)
        for list_id, counted_lists in enumerate(counted_by_list)
        for counted_id in counted_lists
    )
    return counts, np.array([sums[-1] for sums in prefix_sums])
