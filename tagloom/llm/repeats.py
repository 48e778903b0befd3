"""Remove substrings that occur in an earlier document, using a distributed suffix array.

Exact duplicate documents are handled first, and the remaining texts are filtered to candidate
segments that could contain a duplicate. The suffixes of those segments are sorted with the
difference-cover algorithm. Equal windows are then adjacent within one range of the suffix array,
where their bytes are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tagloom.llm import arrays
from tagloom.llm.difference_cover import (
    MIN_DEPTH,
    PERIOD,
    DifferenceCoverBlock,
    argsort_suffixes,
    rank_sampled_suffixes,
)
from tagloom.llm.number_codec import (
    compress_runs,
    decompress_runs,
    pack_runs,
    unpack_runs,
)
from tagloom.llm.sample_sort import (
    choose_splitters,
    partition_by_splitters,
    memo_partition_id,
    iter_rows,
)
from tagloom.llm.stretches import build_candidate_blocks
from tagloom.scratch import ScratchTable, broadcast_if_small
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 50
BLOCK_BYTES = 1_000_000
KEY_BITS = 63

# Prefixes are the largest shuffle payload, so they are split across several passes.
_PASSES = 2
_SPANS = "doc_id long, key long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, block_size: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` spans and remaining bytes (``kept``).

    A UTF-8 byte is removed if it lies in a window that also occurs in a document with a smaller
    id. Windows are matched against the original input and never cross document boundaries.
    ``removed`` lists the maximal spans as ``start`` and exclusive ``end``. A span boundary may
    split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id have no ordering, so they are left intact and do not affect other rows.
    """
    if window < MIN_DEPTH:
        raise ValueError(f"a window must have at least {MIN_DEPTH} bytes")
    text = coalesce(col("text").cast("binary"), lit(b""))
    key = shiftrightunsigned(xxhash64(text), 64 - KEY_BITS).alias("key")
    keyed_docs = docs.select(col("doc_id").cast("long"), key, text.alias("text"))
    eligible = keyed_docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )

    index = ScratchTable(
        eligible.selectExpr(
            "doc_id", "key", "unhex(sha2(text, 256)) digest", "length(text) end"
        )
    )
    n_bytes = index.rows.agg(F.sum("end")).first()[0] or 0
    spans = ScratchTable(_exact_duplicate_spans(index.rows)).rows
    colliding_keys = broadcast_if_small(_find_colliding_keys(index.rows))
    index.remove()

    exact_duplicates = broadcast_if_small(spans.select("doc_id", "key"))
    deduplicated = eligible.join(exact_duplicates, ["doc_id", "key"], "left_anti")
    blocks = build_candidate_blocks(
        deduplicated, colliding_keys, n_bytes, window, block_size, PERIOD
    )
    if (
        n_candidate_bytes := blocks.rows.select(explode("lengths"))
        .agg(F.sum("col"))
        .first()[0]
    ):
        ranked_blocks = rank_sampled_suffixes(
            blocks.rows, n_candidate_bytes, window, block_size
        )
        blocks.remove()
        spans = spans.unionByName(
            _find_duplicate_spans(
                ranked_blocks.rows, n_candidate_bytes, window, block_size
            )
        )
        ranked_blocks.remove()

    return (
        keyed_docs.join(
            broadcast_if_small(_merge_spans(spans)), ["doc_id", "key"], "left"
        )
        .withColumn("n_bytes", length("text").cast("long"))
        .withColumn("removed", coalesce("removed", array()))
        .select("doc_id", "n_bytes", "removed", _remaining_bytes().alias("kept"))
    )


def _exact_duplicate_spans(index: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document."""
    groups = index.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return (
        index.join(broadcast_if_small(groups.filter(col("n") > 1)), "digest")
        .filter(col("doc_id") > col("first"))
        .selectExpr("doc_id", "key", "0L AS start", "bigint(end) AS end")
        .distinct()
    )


def _find_colliding_keys(index: DataFrame) -> DataFrame:
    """Return hash keys shared by different texts. A few collisions are expected among billions."""
    distinct_texts = index.select("key", "digest").distinct()
    return distinct_texts.groupBy("key").count().filter(col("count") > 1).select("key")


def _window_starts(block: dict, window: int) -> np.ndarray:
    return arrays.concat_ranges(block["offsets"], block["lengths"] - window + 1)


def _window_bytes(block: dict, window: int) -> np.ndarray:
    return np.ndarray(
        len(block["text"]) - window + 1, f"S{window}", block["text"], strides=(1,)
    )


class _WindowGroups:
    """A sorted subset of a block's windows, grouped so equal windows are shuffled only once."""

    def __init__(self, starts: np.ndarray, doc_ids: np.ndarray, prefixes: np.ndarray):
        self._starts = starts
        self._owners = doc_ids
        self._heads = arrays.run_start_mask(prefixes)
        group_starts = np.flatnonzero(self._heads)
        self.starts = starts[group_starts]
        self.prefixes = prefixes.take(group_starts)
        self.earliest = np.minimum.reduceat(doc_ids, group_starts)

    def memo(self) -> bytes:
        """Serialize the metadata needed to map group results back to this block's windows.

        Includes the offsets of the windows from each group's earliest document in this block,
        with flags marking where each group starts.
        """
        group_ids = np.cumsum(self._heads) - 1
        earliest_idx = np.flatnonzero(self._owners == self.earliest[group_ids])
        columns = [
            self._starts[earliest_idx],
            arrays.run_start_mask(group_ids[earliest_idx]),
        ]
        return pack_runs(columns, [0, len(earliest_idx)])[0]


class _WindowBlock:
    """A block's windows, split into one list per pass and difference-cover residue."""

    def __init__(self, block: dict, window: int):
        self.cover = DifferenceCoverBlock(block)
        self._bytes = _window_bytes(block, window)
        self._starts = _window_starts(block, window)
        pass_ids = np.frombuffer(block["text"], np.uint8)[self._starts] % _PASSES
        self._lists = 3 * pass_ids + self.cover.residues[self._starts]
        ends = block["offsets"] + block["lengths"]
        self._owners = np.repeat(block["doc_ids"], np.diff(ends, prepend=0))

    def groups(self, list_id: int) -> _WindowGroups:
        """Sort and group the windows in the given list."""
        starts = self.cover.in_order(self._starts[self._lists == list_id], list_id % 3)
        return _WindowGroups(starts, self._owners[starts], self._bytes[starts])


def _find_duplicate_spans(
    ranked_blocks: DataFrame, n_bytes: int, window: int, range_size: int
) -> DataFrame:
    """Use the suffix array to find spans of windows that also occur in an earlier document."""

    def sample_keys(
        block: dict, sample_indices: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        starts = _window_starts(block, window)
        return _window_bytes(block, window)[starts[sample_indices(len(starts))]]

    def build_spans(block_table: pa.Table, block_results: pa.Table) -> pa.Table:
        [block] = iter_rows(block_table.to_batches())
        is_duplicate = np.zeros(block["offsets"][-1] + block["lengths"][-1], bool)
        is_duplicate[_window_starts(block, window)] = True
        for list_id in block_results["list"].unique().to_pylist():
            runs = block_results.filter(
                block_results["list"].to_numpy() == list_id
            ).sort_by("part")
            metadata, *packed_flags = runs["reply"].to_pylist()
            (starts, is_group_start), _ = unpack_runs([metadata])
            [has_earlier_match], _ = unpack_runs(packed_flags)
            is_duplicate[starts] = has_earlier_match[np.cumsum(is_group_start) - 1]
        run_starts, run_ends = arrays.find_true_runs(is_duplicate).T
        segment_idx = np.searchsorted(block["offsets"], run_starts, "right") - 1
        shift = (block["starts"] - block["offsets"])[segment_idx]
        id_columns = {
            "doc_id": block["doc_ids"][segment_idx],
            "key": block["keys"][segment_idx],
        }
        return pa.table(
            {
                **id_columns,
                "start": run_starts + shift,
                "end": run_ends + shift + window - 1,
            }
        )

    splitters = choose_splitters(
        ranked_blocks.drop("ranks"), sample_keys, n_bytes, range_size
    )
    pass_tables = [
        ScratchTable(
            _compare_adjacent_suffixes(ranked_blocks, splitters, window, pass_id)
        )
        for pass_id in range(_PASSES)
    ]
    results = reduce(
        DataFrame.unionByName, [table.rows for table in pass_tables]
    ).groupBy("block")
    layouts = ranked_blocks.drop("text", "ranks").groupBy("block")
    spans = ScratchTable(layouts.cogroup(results).applyInArrow(build_spans, _SPANS))
    for table in pass_tables:
        table.remove()
    return spans.rows


def _compare_adjacent_suffixes(
    ranked_blocks: DataFrame, splitters: Broadcast, window: int, pass_id: int
) -> DataFrame:
    """Merge one pass's suffixes into ranges of the suffix array and compare adjacent prefixes.

    For each run emitted by a block, ``reply`` holds one flag per group indicating whether its
    window occurs in an earlier document. The block's group metadata passes through unchanged.
    """

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            windows = _WindowBlock(block, window)
            for list_id in range(3 * pass_id, 3 * pass_id + 3):
                groups = windows.groups(list_id)
                partition_ids, bounds = partition_by_splitters(
                    groups.prefixes, splitters
                )
                numeric_columns = [
                    groups.earliest,
                    *windows.cover.ranks_ahead(groups.starts, list_id % 3),
                ]
                if len(partition_ids):
                    partition_ids = np.append(
                        partition_ids, memo_partition_id(block, splitters)
                    )
                    yield pa.record_batch(
                        {
                            "block": np.full_like(partition_ids, block["block"]),
                            "list": np.full_like(partition_ids, list_id),
                            "part": partition_ids,
                            "numbers": [
                                *pack_runs(numeric_columns, bounds),
                                groups.memo(),
                            ],
                            "prefixes": [*compress_runs(groups.prefixes, bounds), b""],
                        }
                    )

    def flag_duplicates(partition: pa.Table) -> pa.Table:
        routing_columns = partition.select(["block", "list", "part"])
        if partition["part"][0].as_py() < 0:
            return routing_columns.append_column("reply", partition["numbers"])
        (doc_ids, *ranks), bounds = unpack_runs(partition["numbers"].to_pylist())
        residues = np.repeat(partition["list"].to_numpy() % 3, np.diff(bounds))
        prefixes = b"".join(decompress_runs(partition["prefixes"].to_pylist()))
        order = argsort_suffixes(prefixes, residues, *ranks)

        is_group_start = arrays.run_start_mask(
            np.frombuffer(prefixes, f"S{window}").take(order)
        )
        doc_ids = doc_ids[order]
        has_earlier_match = np.empty(len(order), bool)
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        has_earlier_match[order] = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
        return routing_columns.append_column(
            "reply", pa.array(pack_runs([has_earlier_match], bounds))
        )

    routing_schema = "block long, list long, part long"
    suffix_runs = ranked_blocks.mapInArrow(
        partition_suffixes, f"{routing_schema}, numbers binary, prefixes binary"
    )
    return suffix_runs.groupBy("part").applyInArrow(
        flag_duplicates, f"{routing_schema}, reply binary"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans. Assumes no span is nested in another."""
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    starts = expr("filter(spans.start, (at, i) -> i = 0 OR at > spans[i - 1].end)")
    ends = expr(
        "filter(spans.end, (at, i) -> i + 1 = size(spans) OR at < spans[i + 1].start)"
    )
    removed = arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed")
    return (
        spans.groupBy("doc_id", "key")
        .agg(sorted_spans)
        .select("doc_id", "key", removed)
    )


def _remaining_bytes() -> Column:
    segments = zip_with(
        array_prepend("removed.end", lit(0).cast("long")),
        array_append("removed.start", col("n_bytes")),
        lambda start, end: substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    # These casts preserve the underlying bytes, even if they are not valid UTF-8.
    return array_join(segments.cast("array<string>"), "").cast("binary")
