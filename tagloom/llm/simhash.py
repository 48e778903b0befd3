"""Near-duplicate detection using SimHash fingerprints.

Documents are grouped by fingerprint before the search, so exact duplicates cost only one row.
Similar pairs of distinct fingerprints are found with a pivot distance table and then clustered
using distributed connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tagloom.algorithms.components import connected_components
from tagloom.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from tagloom.llm.corpus import annotate, row_digest
from tagloom.llm.pivots import find_near_pairs
from tagloom.llm.words import WHITESPACE_LOWERCASE_TABLE, WordBuffer
from tagloom.scratch import as_scratch_table, broadcast_if_small
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` along with each text's 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting
    duplicates. Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or wordless texts have fingerprint zero.
    """
    hash_batch = partial(_simhash_batch, shingle_words=shingle_words)
    return annotate(docs, hash_batch, "fingerprint long", keep_cols)


def _simhash_batch(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    words = WordBuffer.of(texts, WHITESPACE_LOWERCASE_TABLE)
    widths = np.minimum(words.counts(), shingle_words)
    n_shingles = np.where(widths > 0, words.counts() - widths + 1, 0)
    start_idx = concat_ranges(words.bounds[:-1], n_shingles)
    starts = words.offsets[start_idx]
    ends = words.offsets[start_idx + np.repeat(widths, n_shingles)] - 1
    shingles = map(words.data.__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
    bounds = lengths_to_bounds(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = segment_sums(hash_bytes[bit // 8] >> bit % 8 & 1, bounds)
        fingerprints |= (2 * bit_counts > n_shingles).astype(np.int64) << bit
    return [fingerprints]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The zero
    fingerprint of texts without words is treated like any other. ``component_id`` is the smallest
    ``doc_id`` in the connected component. Rows with a null id still contribute edges; a component
    containing only such rows has a null ``component_id``.
    """
    fingerprints = as_scratch_table(compute_fingerprints(docs, shingle_words))
    representatives = broadcast_if_small(
        _select_representatives(fingerprints, "doc_id", max_distance)
    )
    return fingerprints.join(representatives, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    keep_cols: Sequence[str],
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``keep_cols`` for exactly one row per group defined by ``group_near_duplicates``.

    Keeps the row with the smallest ``doc_id``, ordering nulls last. Ties are broken by a digest of
    the row's values, and identical rows are deduplicated.
    """
    digest_cols = list(dict.fromkeys(["doc_id", "text", *keep_cols]))
    rank = struct(
        col("doc_id").isNull(), coalesce("doc_id", lit(0)), row_digest(*digest_cols)
    )
    ranked = docs.select(struct(*keep_cols).alias("row"), "text", rank.alias("rank"))
    fingerprints = as_scratch_table(
        compute_fingerprints(ranked, shingle_words, ["rank"])
    )
    duplicates = as_scratch_table(
        fingerprints.join(
            broadcast_if_small(
                _select_representatives(fingerprints, "rank", max_distance)
            ),
            "fingerprint",
        )
        .groupBy("rank", (col("rank") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    unique_rows = ranked.join(
        broadcast_if_small(duplicates.select("rank")), "rank", "left_anti"
    )
    tied_rows = ranked.join(
        broadcast_if_small(duplicates.filter("leads").select("rank")),
        "rank",
        "left_semi",
    )
    return unique_rows.unionByName(tied_rows.dropDuplicates(["rank"])).select("row.*")


def _select_representatives(
    fingerprints: DataFrame, rank_col: str, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to that group's minimum ``rank_col`` value."""
    distinct_fingerprints = as_scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank_col).alias("lowest"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_pairs(distinct_fingerprints, max_distance), "one", "other"
    )
    members = as_scratch_table(
        distinct_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        )
        .filter((col("n") > 1) | col("node").isNotNull())
        .select(
            "fingerprint",
            "lowest",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = broadcast_if_small(
        members.groupBy("component").agg(F.min("lowest").alias("leader"))
    )
    return members.join(representatives, "component").select("fingerprint", "leader")
