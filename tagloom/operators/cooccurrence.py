"""Exact tag and tag-pair counts, used by every association job.

The algorithm depends on the vocabulary size, which is measured first:

- Up to about a thousand tags, baskets are encoded as bitsets and need only one shuffle (``products``).
- With more, infrequent tags are pruned first, which often leaves few enough for bitsets.
- Otherwise pairs are generated in tiles of bounded size (``pairing``), and the widest baskets are
  only checked against candidate pairs from the other baskets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    col,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
)

from tagloom.algorithms import pairing
from tagloom.algorithms.bitsets import Vocabulary
from tagloom.algorithms.products import count_cooccurrences
from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.scratch import broadcast_if_small, materialize

# Maximum baskets per tag excluded from candidate generation. Any further ones are paired normally.
_MAX_WITHHELD = 256


@dataclass(frozen=True)
class CooccurrenceCounts:
    """Tag and pair counts per basket population.

    ``tags`` has ``tagid``, ``n_tag`` and ``n_baskets``. ``pairs`` has ``tag_a`` > ``tag_b`` with
    ``count_a``, ``count_b``, ``count_ab`` and ``n_baskets``, for co-occurring pairs.
    """

    tags: DataFrame
    pairs: DataFrame


def count_baskets(
    baskets: Baskets,
    min_count: int = 1,
    *,
    relevant: Callable[[DataFrame], DataFrame] = lambda tags: tags,
    needed: Column | None = None,
    read_once: bool = False,
) -> CooccurrenceCounts:
    """Count the baskets containing each tag and each pair, keeping counts of at least ``min_count``.

    Two pruning hints reduce work for large vocabularies; anything they exclude may be omitted.
    ``relevant`` filters the tag counts. ``needed`` is an expression over a tag's ``n_tag`` and
    ``n_baskets`` giving the minimum count its pairs must reach. Set ``read_once`` to skip
    checkpointing when the result will be read only once.
    """
    vocabulary = Vocabulary.of(baskets.rows)
    if vocabulary is None:
        return _count_open_vocabulary(baskets, min_count, relevant, needed)
    return _count_bit_sets(baskets, vocabulary, min_count, read_once=read_once)


def count_rows(
    baskets: Baskets, min_support: float = 0.0, *, read_once: bool = False
) -> CooccurrenceCounts:
    """Count with duplicates: in each basket, a pair is weighted by the product of its tags' row counts.

    These products can overflow 64 bits, so ``count_ab`` is a double. Pairs below ``min_support`` may
    be omitted.
    """
    vocabulary = Vocabulary.of(baskets.rows)
    if vocabulary is not None:
        weighted = baskets.with_rows(baskets.multiplicities())
        return _count_bit_sets(weighted, vocabulary, weight="n", read_once=read_once)
    aggregated = baskets.with_rows(materialize(baskets.multiplicities()))
    tags = broadcast_if_small(
        aggregated.per_tag(F.sum("n").alias("n_tag"), F.sum(F.pow("n", 2)).alias("own"))
    )
    # By Cauchy-Schwarz, a pair's count cannot exceed the larger of its tags' self-pair counts.
    anchors = tags.filter(col("own") >= min_support * col("n_baskets"))
    pair_counts = _count_anchored_pairs_by_rows(aggregated, anchors)
    return CooccurrenceCounts(
        tags.drop("own"), pair_statistics(pair_counts, tags, aggregated.scope)
    )


def pair_statistics(
    pair_counts: DataFrame, tags: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join pair counts to tag counts to add ``count_a``, ``count_b`` and ``n_baskets``."""
    counts_a = tags.withColumnsRenamed({"tagid": "tag_a", "n_tag": "count_a"})
    counts_b = tags.select(
        *scope, col("tagid").alias("tag_b"), col("n_tag").alias("count_b")
    )
    return (
        pair_counts.select(*scope, *PAIR_COLUMNS, "count_ab")
        .join(counts_a, [*scope, "tag_a"])
        .join(counts_b, [*scope, "tag_b"])
        .select(*scope, *PAIR_COLUMNS, "count_a", "count_b", "count_ab", "n_baskets")
    )


def _count_bit_sets(
    baskets: Baskets,
    vocabulary: Vocabulary,
    min_count: int = 1,
    weight: str | None = None,
    read_once: bool = False,
) -> CooccurrenceCounts:
    packed = baskets.with_population(vocabulary.pack(baskets.rows, baskets.key, weight))
    if baskets.scope:
        # Matrix products need many baskets. Range partitioning groups small populations and splits large ones.
        packed = packed.repartitionByRange(*baskets.scope, F.hash(*baskets.key))
    counts = vocabulary.name_pairs(
        count_cooccurrences(packed, baskets.scope, min_count)
    )
    if not read_once:
        counts = materialize(counts)
    is_diagonal = col("tag_a") == col("tag_b")
    tags = counts.filter(is_diagonal).select(
        *baskets.scope,
        col("tag_a").alias("tagid"),
        col("count_a").alias("n_tag"),
        "n_baskets",
    )
    return CooccurrenceCounts(tags, counts.filter(~is_diagonal))


def _count_open_vocabulary(
    baskets: Baskets,
    min_count: int,
    relevant: Callable[[DataFrame], DataFrame],
    needed: Column | None,
) -> CooccurrenceCounts:
    needed = lit(min_count) if needed is None else greatest(needed, lit(min_count))
    deduped = baskets.with_rows(materialize(baskets.memberships()))
    basket_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*deduped.key), 64)
    )
    all_tags = deduped.per_tag(
        F.count("*").alias("n_tag"), bit_xor(basket_bit).alias("signature")
    )
    tags = broadcast_if_small(
        relevant(all_tags).withColumn("needed", needed).filter("n_tag >= needed")
    )
    vocabulary = Vocabulary.of(tags)
    if vocabulary is None:
        frequent_rows = deduped.rows.join(tags.drop("n_baskets"), deduped.tag_columns)
        pair_counts = _count_pairs_pruning_wide_baskets(
            deduped.with_rows(frequent_rows)
        )
    else:
        pair_counts = _count_bit_sets(deduped, vocabulary, min_count).pairs
    frequent_pairs = pair_counts.filter(col("count_ab") >= min_count)
    return CooccurrenceCounts(
        tags.drop("needed", "signature"),
        pair_statistics(frequent_pairs, tags, deduped.scope),
    )


def _count_pairs_pruning_wide_baskets(baskets: Baskets) -> DataFrame:
    """Compute ``count_ab`` for a superset of the pairs that reach both tags' ``needed`` count.

    A scanner with a million tags would generate half a trillion pairs found in no other basket. But
    a pair that needs k baskets is still found when each tag's k - 1 widest baskets are excluded
    (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The excluded baskets are then checked
    only against the resulting candidate pairs.
    """
    wide_baskets = broadcast_if_small(
        pairing.find_oversized_groups(baskets.rows, baskets.basket_columns)
    )
    if wide_baskets.isEmpty():
        return _count_pairs_in_tiles(baskets, max_width=pairing.TILE_SIZE)

    join_keys = [*baskets.basket_columns, "tagid"]
    wide_rows = materialize(baskets.rows.join(wide_baskets, baskets.basket_columns))
    width_window = Window.partitionBy(*baskets.tag_columns).orderBy(
        desc("width"), *baskets.key
    )
    excluded_rows = broadcast_if_small(
        wide_rows.withColumn("place", row_number().over(width_window))
        .filter((col("place") <= _MAX_WITHHELD) & (col("place") < col("needed")))
        .select(*join_keys)
    )
    prefix_rows = materialize(baskets.rows.join(excluded_rows, join_keys, "left_anti"))
    candidate_counts = materialize(
        _count_pairs_in_tiles(baskets.with_rows(prefix_rows))
    )

    directions = [
        struct(col(tag_col).alias("tagid"), col(partner_col).alias("partner"))
        for tag_col, partner_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    excluded_counts = (
        candidate_counts.select(
            *baskets.scope, *PAIR_COLUMNS, inline(array(*directions))
        )
        .join(excluded_rows, baskets.tag_columns)
        .withColumn("tagid", col("partner"))
        .join(wide_rows, join_keys, "left_semi")
        .select(*baskets.basket_columns, *PAIR_COLUMNS)
        .distinct()
        .select(*baskets.scope, *PAIR_COLUMNS, lit(1).alias("count_ab"))
    )
    partial_counts = candidate_counts.unionByName(excluded_counts)
    return partial_counts.groupBy(*baskets.scope, *PAIR_COLUMNS).agg(
        F.sum("count_ab").alias("count_ab")
    )


def _count_anchored_pairs_by_rows(baskets: Baskets, anchors: DataFrame) -> DataFrame:
    """Compute row-weighted ``count_ab`` for pairs with at least one tag in ``anchors``."""
    item = struct("tagid", "n", col("n_tag").isNotNull().alias("is_anchor")).alias(
        "item"
    )
    flagged = baskets.rows.join(anchors, baskets.tag_columns, "left").select(
        *baskets.basket_columns, item
    )
    pairs = (
        pairing.cross_join_pairs(
            flagged.filter("item.is_anchor"), flagged, baskets.basket_columns
        )
        .filter(~col("b.is_anchor") | (col("b") < col("a")))
        .withColumns({"a": greatest("a", "b"), "b": least("a", "b")})
    )
    return _per_pair(
        pairs, baskets.scope, F.sum(col("a.n").cast("double") * col("b.n"))
    )


def _count_pairs_in_tiles(baskets: Baskets, max_width: int | None = None) -> DataFrame:
    """Count pairs, pruning before the shuffle any that cannot reach their tags' ``needed`` count.

    Each basket flips one bit of its tags' ``signature``, so every bit that differs between two
    signatures implies a basket containing only one of the two tags.
    """
    item = struct("tagid", "n_tag", "needed", "signature")
    pairs = pairing.self_join_pairs(
        baskets.rows, baskets.basket_columns, item, max_width=max_width
    )
    hamming_distance = expr("bit_count(a.signature ^ b.signature)")
    upper_bound = least(
        "a.n_tag", "b.n_tag", (col("a.n_tag") + col("b.n_tag") - hamming_distance) / 2
    )
    is_candidate = upper_bound >= greatest("a.needed", "b.needed")
    return _per_pair(pairs.filter(is_candidate), baskets.scope, F.count("*"))


def _per_pair(pairs: DataFrame, scope: Sequence[str], count: Column) -> DataFrame:
    tags = col("a.tagid").alias("tag_a"), col("b.tagid").alias("tag_b")
    return pairs.groupBy(*scope, *tags).agg(count.alias("count_ab"))
