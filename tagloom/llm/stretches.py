"""Prefilter a corpus to candidate segments whose windows could also occur in another text.

A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window
whose anchor appears in no other text has no duplicate and need not be sorted. Adjacent windows
usually share an anchor, which makes checking anchors ten times cheaper than checking windows.
This is only a prefilter: a hash collision just adds a few more candidate bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
)

from tagloom.llm import arrays
from tagloom.llm.corpus import iter_text_slices
from tagloom.llm.number_codec import pack_runs, unpack_runs
from tagloom.scratch import ScratchTable
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_LAYOUT_COLUMNS = ("doc_ids", "keys", "starts", "offsets", "lengths")

# Extra hash bits beyond what the anchor count requires, for a collision rate of about 1 in 1,000.
_SPARE_BITS = 10
_BYTES_PER_ANCHOR = 10
# An anchor repeated more often than this in one text is a candidate without checking other texts.
_MAX_OWN_REPEATS = 256
_SLICE_BYTES = 4 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_candidate_blocks(
    docs: DataFrame,
    colliding_keys: DataFrame,
    n_bytes: int,
    window: int,
    block_size: int,
    alignment: int,
) -> ScratchTable:
    """Materialize the segments covering all windows with a shared anchor, packed into blocks.

    ``docs`` has a ``doc_id``, a ``text`` of at least ``window`` bytes, and a non-negative text hash
    as ``key``. Anchors cannot distinguish texts whose key is in ``colliding_keys``, so those texts
    are included in full.

    Each block has a unique ``block`` id and about ``block_size`` bytes of ``text``. It lists its
    segments' ``doc_ids``, ``keys``, ``starts`` (within the document), ``offsets`` (within the
    block) and ``lengths``.

    Segments are partitioned by their minimum anchor and padded so that it falls on a multiple of
    ``alignment``. Duplicate passages therefore tend to be co-located in one block, and their equal
    suffixes are shuffled only once.
    """
    n_anchors = n_bytes // _BYTES_PER_ANCHOR + 1
    hash_mask = (1 << n_anchors.bit_length() + _SPARE_BITS) - 1

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segments in iter_text_slices(batches, block_size):
            doc_ids, keys, starts, anchors = (
                column.to_numpy() for column in batch.columns[:4]
            )
            lengths = np.array([len(segment) for segment in segments])
            hashes = (
                _substring_hashes(b"".join(segments), window).view(np.int64) & hash_mask
            )
            matches = np.flatnonzero(
                hashes == np.repeat(anchors, lengths)[: len(hashes)]
            )
            anchor_offsets = np.append(matches, 0)[
                matches.searchsorted(arrays.lengths_to_bounds(lengths)[:-1])
            ]
            padded_lengths = lengths + -np.diff(anchor_offsets, prepend=0) % alignment
            text = b"".join(map(bytes.rjust, segments, padded_lengths.tolist()))
            layout = doc_ids, keys, starts, np.cumsum(padded_lengths) - lengths, lengths
            yield pa.record_batch(
                [[value] for value in (text, *layout)], ["text", *_LAYOUT_COLUMNS]
            )

    candidates = ScratchTable(
        _find_candidate_windows(
            docs, window, hash_mask, math.ceil(n_anchors / block_size)
        )
    )
    full_text_runs = colliding_keys.selectExpr(
        "key", "0L AS first", "bigint(null) AS end", "key AS anchor"
    )
    runs = candidates.rows.join(colliding_keys, "key", "left_anti").unionByName(
        full_text_runs
    )
    length_expr = f"int(least(end - start, {block_size})) + {window - 1}"
    blocks = ScratchTable(
        docs.join(runs.hint("shuffle_hash"), "key")
        .withColumn("end", coalesce("end", length("text") - window + 1))
        .withColumn(
            "start", explode(sequence("first", col("end") - 1, lit(block_size)))
        )
        .withColumn("text", expr(f"substring(text, int(start) + 1, {length_expr})"))
        .select("doc_id", "key", "start", "anchor", "text")
        # Unlike repartition, rebalance splits partitions skewed by a very common passage.
        .hint("rebalance", "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            pack_blocks,
            ", ".join(
                ["text binary", *(f"{name} array<long>" for name in _LAYOUT_COLUMNS)]
            ),
        )
        .withColumn("block", monotonically_increasing_id())
    )
    candidates.remove()
    return blocks


def _substring_hashes(text: bytes, window: int) -> np.ndarray:
    """Hash every substring of about two thirds of the window length."""
    word_hashes = arrays.eight_byte_windows(text) * _HASH_MULTIPLIER
    word_hashes ^= word_hashes >> 32
    hashes = word_hashes
    for start in range(8, window * 2 // 3 - 7, 8):
        hashes = hashes[:-8] * _HASH_MULTIPLIER
        hashes += word_hashes[start:]
    return hashes


def _select_anchors(
    text: bytes, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a text's anchors in order, with each anchor's first window offset and window count."""
    hashes, width = _substring_hashes(text, window), 1
    while step := min(width, len(hashes) - (len(text) - window + 1)):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    is_boundary = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_boundary[1:-1])
    [bounds] = is_boundary.nonzero()
    return hashes[bounds[:-1]].view(np.int64), bounds[:-1], bounds[1:] - bounds[:-1]


def _find_candidate_windows(
    docs: DataFrame, window: int, hash_mask: int, n_partitions: int
) -> DataFrame:
    """Return runs of windows with shared anchors per ``key``, each with its minimum ``anchor``."""

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            key_by_text = dict(zip(texts, batch["key"].to_pylist()))
            text_anchors = [_select_anchors(text, window) for text in key_by_text]
            anchors, starts, counts = map(np.concatenate, zip(*text_anchors))
            anchors &= hash_mask
            keys = np.repeat(
                list(key_by_text.values()),
                [len(columns[0]) for columns in text_anchors],
            )
            # To avoid skew from frequent anchors, rows already matched within this slice go to an
            # arbitrary partition together. Only one per anchor also goes to its hash partition.
            is_first, is_matched = _anchor_match_masks(keys, anchors)
            probe_idx = np.flatnonzero(is_first | ~is_matched)
            matched_idx = np.flatnonzero(is_matched)
            partition_ids = (
                np.append(anchors[probe_idx], np.full(len(matched_idx), keys[0]))
                % n_partitions
            )
            yield _pack_by_partition(
                [keys, anchors, starts, counts],
                np.append(probe_idx, matched_idx),
                partition_ids,
            )

    def match_anchors(partition: pa.Table) -> pa.Table:
        columns, _ = unpack_runs(partition["run"].to_pylist())
        matched_idx = np.flatnonzero(_anchor_match_masks(*columns[:2])[1])
        return pa.table(
            _pack_by_partition(
                columns, matched_idx, columns[0][matched_idx] % n_partitions
            )
        )

    def merge_window_runs(partition: pa.Table) -> pa.Table:
        columns, _ = unpack_runs(partition["run"].to_pylist())
        order, is_first = arrays.argsort_with_run_starts(columns[0], columns[2])
        keys, anchors, starts, counts = (column[order[is_first]] for column in columns)
        run_starts = np.flatnonzero(
            arrays.run_start_mask(keys) | (starts != np.roll(starts + counts, 1))
        )
        return pa.table(
            {
                "key": keys[run_starts],
                "first": starts[run_starts],
                "end": np.maximum.reduceat(starts + counts, run_starts),
                "anchor": np.minimum.reduceat(anchors, run_starts),
            }
        )

    # A text's output depends on its slice, so sort to keep slices deterministic on task retries.
    sorted_docs = docs.select("key", "text").sortWithinPartitions("key")
    anchor_runs = sorted_docs.mapInArrow(partition_anchors, "part long, run binary")
    matches = anchor_runs.groupBy("part").applyInArrow(
        match_anchors, "part long, run binary"
    )
    return matches.groupBy("part").applyInArrow(
        merge_window_runs, "key long, first long, end long, anchor long"
    )


def _pack_by_partition(
    columns: list[np.ndarray], row_idx: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    order = arrays.fast_argsort(partition_ids)
    run_starts, row_idx = (
        np.flatnonzero(arrays.run_start_mask(partition_ids[order])),
        row_idx[order],
    )
    runs = pack_runs(
        [column[row_idx] for column in columns], np.append(run_starts, len(order))
    )
    return pa.record_batch(
        {"part": partition_ids[order[run_starts]], "run": pa.array(runs, pa.binary())}
    )


def _anchor_match_masks(
    keys: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first row of each anchor and for rows with a matched anchor.

    An anchor is matched if it occurs under several keys or more than ``_MAX_OWN_REPEATS`` times.
    """
    order, is_group_start = arrays.argsort_with_run_starts(anchors)
    duplicate_idx = np.flatnonzero(arrays.duplicate_mask(is_group_start))
    order = order[duplicate_idx]
    is_group_start = is_group_start[duplicate_idx]
    group_ids = np.cumsum(is_group_start) - 1
    is_shared = np.bincount(group_ids) > _MAX_OWN_REPEATS
    is_shared[group_ids[arrays.run_start_mask(keys[order]) & ~is_group_start]] = True
    is_first = np.ones(len(keys), bool)
    is_matched = np.zeros(len(keys), bool)
    is_first[order], is_matched[order] = is_group_start, is_shared[group_ids]
    return is_first, is_matched
