"""Pack tokenized documents into training sequences using minimum bin slack.

A document is split only if it exceeds the sequence capacity. Pieces are hash-partitioned into
bounded shards, and each shard fills one sequence at a time: the longest remaining piece is placed
first, then a subset-sum search selects the pieces that minimize the unused capacity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagloom.llm.corpus import CachedBroadcast, iter_text_slices
from tagloom.llm.word_encoder import WordEncoder
from tagloom.scratch import as_scratch_table
from tagloom.workers import split_batches, register_pickle_by_value

register_pickle_by_value(__name__)

CAPACITY = 4096
PIECES_PER_SHARD = 8192

_SLICE_BYTES = 3 * 1024 * 1024
_SEQUENCES_PER_BATCH = 256


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32)
    and ``doc_tokens``. A null or empty text produces only the EOS token. Duplicate rows and rows
    with a null id are each treated as a separate document.
    """
    encoder = CachedBroadcast(docs.sparkSession, WordEncoder(tokenizer_path))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            pieces = []
            for row_idx, token_ids in enumerate(encoder.get().encode(texts)):
                ids = np.append(token_ids, eos_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (row_idx, start, len(piece), piece.tobytes(), len(ids))
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "length", "ids", "doc_tokens"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return input_df.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Only ``length`` is read, and it must be between 1 and ``capacity``; other columns pass through.
    Pieces are sharded by a materialized row id, which avoids data skew and keeps task retries
    deterministic. Pieces of equal length are placed in row id order. Sequence ids are unique but
    not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_df = as_scratch_table(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    n_shards = max(math.ceil(indexed_df.count() / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_pieces = shard.sort_by("row")["piece"].combine_chunks()
        sequence_ids, offsets = bin_pack_shard(
            shard_pieces.field("length").to_numpy(), capacity
        )
        base_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {
                "piece": shard_pieces,
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    schema = (
        StructType([indexed_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        indexed_df.withColumn("shard", pmod(xxhash64("row"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def bin_pack_shard(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local sequence id and offset of each piece in a shard."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have between 1 and {capacity} ids")
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    pieces_by_length = [[] for _ in length_counts]
    for piece_idx in reversed(range(len(lengths))):
        pieces_by_length[lengths[piece_idx]].append(piece_idx)

    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_id = 0
    for longest in range(capacity, 0, -1):
        while length_counts[longest]:
            length_counts[longest] -= 1
            selected = solve_subset_sum(length_counts, capacity - longest)
            for length, count in selected.items():
                length_counts[length] -= count
            offset = 0
            for length in [longest, *selected.elements()]:
                piece_idx = pieces_by_length[length].pop()
                sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, offset
                offset += length
            sequence_id += 1
    return sequence_ids, offsets


def solve_subset_sum(length_counts: np.ndarray, capacity: int) -> Counter[int]:
    """Return the piece counts per length that best fill ``capacity`` without exceeding it.

    Bit ``s`` of ``reachable`` is set if some subset of the pieces sums to ``s``. Lengths are tried
    in descending order to save short pieces for later gaps, and the search stops at an exact fit.
    The counts are recovered by backtracking through the bitsets.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length in map(int, np.flatnonzero(length_counts[: capacity + 1] > 0)[::-1]):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids`` and ordered ``piece_lengths``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SEQUENCES_PER_BATCH):
            sequences = []
            for parts in batch["parts"].to_pylist():
                ids = np.frombuffer(b"".join(parts), "<i4")
                padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
                sequences.append(np.pad(ids, (0, padding), constant_values=pad_id))
            yield batch.set_column(1, "input_ids", pa.array(sequences))

    return (
        packed_df.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id", "pieces.ids AS parts", "pieces.length AS piece_lengths"
        )
        .mapInArrow(
            assemble_partition,
            "sequence_id long, input_ids array<int>, piece_lengths array<long>",
        )
    )
