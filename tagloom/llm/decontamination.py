"""Detect benchmark contamination in a training corpus using suffix arrays over the corpus.

Each task splits its documents into shards of bounded size and builds a word-level suffix array for
each. Every suffix of every benchmark item is binary-searched in every shard, which gives its
longest verbatim match and all occurrences of that match. Words are compared exactly, not by hash,
and the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tagloom.llm import arrays
from tagloom.llm.corpus import CachedBroadcast, annotate, iter_text_slices
from tagloom.llm.words import PUNCTUATION_LOWERCASE_TABLE, WordBuffer
from tagloom.scratch import as_scratch_table
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 1024 * 1024
# A larger benchmark is searched in blocks of this size, with one pass over the corpus for each.
BLOCK_BYTES = 8 * 1024 * 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, by the rank of their second halves.
    """
    suffixes = arrays.fast_argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[suffixes]
    prefix_length = 1
    while len(tied):
        run_starts = arrays.run_start_mask(keys)
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * run_starts)
        tied = tied[arrays.duplicate_mask(run_starts)]
        starts = suffixes[tied]
        keys = arrays.composite_keys(ranks[starts], ranks[starts + prefix_length])
        order = arrays.fast_argsort(keys)
        suffixes[tied], keys = starts[order], keys[order]
        prefix_length *= 2
    return suffixes


class _BenchmarkBlock:
    """A block of tokenized benchmark items. Each word starts one query suffix."""

    def __init__(self, table: pa.Table):
        self.ids = table["item_id"].to_pylist()
        self.words = WordBuffer.of(
            table["text"].to_pylist(), PUNCTUATION_LOWERCASE_TABLE
        )
        self.item_of = arrays.bounds_to_segment_ids(self.words.bounds)


class _SuffixArrayShard:
    """A suffix array over one shard of documents.

    Each document ends with a unique sentinel, so matches cannot cross document boundaries.
    """

    def __init__(self, texts: list[bytes]):
        words = WordBuffer.of(texts, PUNCTUATION_LOWERCASE_TABLE)
        word_ids, self._vocabulary = words.numbered()
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        self._symbols = np.insert(word_ids, words.bounds[1:], sentinels)
        self.n_words = words.counts()
        self.bounds = arrays.lengths_to_bounds(self.n_words + 1)
        self.doc_of = arrays.bounds_to_segment_ids(self.bounds)
        self.suffixes = build_suffix_array(self._symbols)

    def search(
        self, items: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1, the matching queries and their suffix array ranges."""
        query_symbols = items.words.places_in(self._vocabulary)
        item_ends = items.words.bounds[items.item_of + 1]
        queries = np.flatnonzero(query_symbols >= 0)
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(self.suffixes))
        for depth in count():
            in_bounds = queries + depth < item_ends[queries]
            queries = queries[in_bounds]
            low = low[in_bounds]
            high = high[in_bounds]
            low = self._first_at_least(query_symbols[queries + depth], depth, low, high)
            high = self._first_at_least(
                query_symbols[queries + depth] + 1, depth, low, high
            )
            has_match = low < high
            queries = queries[has_match]
            low = low[has_match]
            high = high[has_match]
            if not len(queries):
                return
            yield depth + 1, queries, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below_target = self._symbols[self.suffixes[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Annotate each document with its benchmark matches.

    Returns the ``keep`` columns plus ``n_words``, ``hit_words``, ``item_ids`` and
    ``longest_match``.

    A match counts if it has at least ``window`` words or covers an entire shorter item.
    ``hit_words`` holds the zero-based positions of the words in such matches. ``item_ids`` holds
    the distinct matched item IDs, sorted as strings; an item with a null ID contributes to
    ``hit_words`` but is not listed. Null and empty texts in either input have no words and match
    nothing.
    """
    hits_schema = "n_words long, hits array<long>, items array<string>, longest long"
    merge_exprs = {
        "hit_words": array_sort(array_union("hit_words", "hits")),
        "item_ids": array_sort(array_union("item_ids", "items")),
        "longest_match": greatest("longest_match", "longest"),
    }
    keep = [name for name in keep if name not in ("n_words", *merge_exprs)]
    blocks = _blocks(benchmark)
    df, merged_cols = docs, []
    for block in blocks:
        passthrough_cols = (
            keep if block is blocks[-1] else list(dict.fromkeys([*keep, "text"]))
        )
        search = partial(_find_hits, items=_broadcast_benchmark(block), window=window)
        hits_df = annotate(
            df, search, hits_schema, passthrough_cols + merged_cols, SHARD_BYTES
        )
        exprs = (
            merge_exprs
            if merged_cols
            else dict(zip(merge_exprs, map(col, ("hits", "items", "longest"))))
        )
        df = hits_df.withColumns(exprs).select(
            *passthrough_cols, "n_words", *merge_exprs
        )
        merged_cols = [*merge_exprs]
        if block is not blocks[-1]:
            df = as_scratch_table(df)
    return df


def _find_hits(
    texts: list[bytes], items: CachedBroadcast[_BenchmarkBlock], window: int
) -> list:
    shard = _SuffixArrayShard(texts)
    items = items.get()
    min_lengths = np.minimum(items.words.counts(), window)[items.item_of]
    match_lengths = np.zeros(len(shard.suffixes), np.int64)
    ids_by_doc = [set() for _ in texts]
    for length, queries, low, high in shard.search(items):
        # Ranges for the same match length are equal or disjoint, so each position is visited once.
        is_hit = min_lengths[queries] <= length
        range_starts, unique_idx = np.unique(low[is_hit], return_index=True)
        match_lengths[
            shard.suffixes[
                arrays.concat_ranges(
                    range_starts, high[is_hit][unique_idx] - range_starts
                )
            ]
        ] = length

        ids_by_range = defaultdict(set)
        for i in np.flatnonzero(min_lengths[queries] == length):
            ids_by_range[low[i], high[i]].add(items.ids[items.item_of[queries[i]]])
        for (start, end), item_ids in ids_by_range.items():
            for doc_idx in set(shard.doc_of[shard.suffixes[start:end]].tolist()):
                ids_by_doc[doc_idx] |= item_ids

    starts = np.flatnonzero(match_lengths)
    hits = np.flatnonzero(
        arrays.interval_mask(starts, starts + match_lengths[starts], len(match_lengths))
    )
    positions = hits - shard.bounds[shard.doc_of[hits]]
    return [
        shard.n_words,
        pa.ListArray.from_arrays(np.searchsorted(hits, shard.bounds), positions),
        [sorted(item_ids - {None}) for item_ids in ids_by_doc],
        np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
    ]


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str],
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns of documents in which ``find_contamination`` finds no match."""
    hits_df = find_contamination(docs, benchmark, window, keep)
    return hits_df.filter(size("hit_words") == 0).select(*keep)


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find each benchmark suffix's longest verbatim match in the corpus, with no minimum length.

    Returns the suffix's start (``item_id``, ``item_word``), the match ``length`` in words, and the
    location of one occurrence (``doc_id``, ``doc_word``). Suffixes whose first word is not in the
    corpus are omitted. Items with the same ID are aggregated together.
    """
    df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "item_id string, item_word long, length long, doc_id long, doc_word long"
    match_dfs = [
        df.mapInArrow(
            partial(_longest_matches_per_shard, items=_broadcast_benchmark(block)),
            schema,
        )
        for block in _blocks(benchmark)
    ]
    longest = F.max(struct("length", "doc_id", "doc_word")).alias("match")
    longest_dfs = [
        as_scratch_table(match_df.groupBy("item_id", "item_word").agg(longest))
        for match_df in match_dfs
    ]
    return reduce(DataFrame.unionByName, longest_dfs).select(
        "item_id", "item_word", "match.*"
    )


def _longest_matches_per_shard(
    batches: Iterator[pa.RecordBatch], items: CachedBroadcast[_BenchmarkBlock]
) -> Iterator[pa.RecordBatch]:
    items = items.get()
    for batch, texts in iter_text_slices(batches, SHARD_BYTES):
        shard = _SuffixArrayShard(texts)
        lengths, positions = np.zeros((2, len(items.words)), np.int64)
        for length, queries, low, _ in shard.search(items):
            lengths[queries], positions[queries] = length, shard.suffixes[low]
        queries = np.flatnonzero(lengths)
        item_idx = items.item_of[queries]
        doc_idx = shard.doc_of[positions[queries]]
        yield pa.record_batch(
            {
                "item_id": pa.array(items.ids, pa.string()).take(item_idx),
                "item_word": queries - items.words.bounds[item_idx],
                "length": lengths[queries],
                "doc_id": batch["doc_id"].take(doc_idx),
                "doc_word": positions[queries] - shard.bounds[doc_idx],
            }
        )


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into blocks sized by ``BLOCK_BYTES``."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = as_scratch_table(items.filter(col("text").isNotNull()).distinct())
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_benchmark(block: DataFrame) -> CachedBroadcast[_BenchmarkBlock]:
    return CachedBroadcast(block.sparkSession, _BenchmarkBlock(block.toArrow()))
