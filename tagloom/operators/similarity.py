"""Exact Jaccard similarity self-join on the tag sets of addresses.

Identical tag sets are deduplicated first. Candidate pairs then come from a join on prefix
signatures (Wang, Li and Feng, 2012): with tags sorted by ascending frequency, two sets that overlap
in m tags share k of them before their last m - k. The filter has no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tagloom.algorithms import pairing
from tagloom.algorithms.identical_sets import group_identical_sets
from tagloom.scratch import broadcast_if_small, materialize

_SIGNATURE_TAGS = 5
_MAX_MISSING_TAGS = 4
_MAX_LISTED_TAGS = 64


@dataclass(frozen=True)
class _Bounds:
    """Size and overlap bounds for two distinct, similar sets of at least ``min_tags`` tags."""

    threshold: Fraction
    min_tags: int

    @property
    def signature_tags(self) -> int:
        """The number of tags per signature, a lower bound on the overlap of any matching pair."""
        return min(_SIGNATURE_TAGS, math.ceil(self.threshold * (self.min_tags + 1)))

    @property
    def small_size(self) -> int:
        """The largest set size for which the number of multi-tag signatures stays small."""
        sizes = range(1, _MAX_LISTED_TAGS + 1)
        return max(
            n for n in sizes if n - math.ceil(self.threshold * n) <= _MAX_MISSING_TAGS
        )

    def reached_by(self, part: Column, total: Column) -> Column:
        """Check whether ``part / total`` meets the threshold, using integer arithmetic."""
        return part * self.threshold.denominator >= total * self.threshold.numerator

    def needed_overlap(self, size: Column) -> Column:
        """Return the minimum number of tags a set of this size must share with any match."""
        min_overlap = ceil(size * self.threshold.numerator / self.threshold.denominator)
        return greatest(min_overlap, lit(self.signature_tags))


def find_similar_pairs(
    pairs: DataFrame, min_similarity: float = 0.8, min_tags: int = 5
) -> DataFrame:
    """Return pairs ``ip_a`` > ``ip_b`` that meet ``min_similarity``, with at least ``min_tags`` each."""
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    bounds = _Bounds(Fraction(min_similarity).limit_denominator(10_000), min_tags)
    distinct_pairs = materialize(pairs.distinct())
    members = materialize(_group_identical_sets(distinct_pairs, min_tags))
    leaders = members.filter(col("ipid") == col("leader")).select(
        "ipid", "size", "n_shards"
    )

    leader_tags = materialize(distinct_pairs.join(broadcast_if_small(leaders), "ipid"))
    tag_counts = leader_tags.groupBy("tagid").agg(count("*").alias("holders"))
    shared_tags = materialize(
        leader_tags.join(
            broadcast_if_small(tag_counts.filter(col("holders") > 1)), "tagid"
        ).select(struct("size", "ipid", "n_shards").alias("set"), "tagid", "holders")
    )
    matches = _verify_candidates(
        _generate_candidates(shared_tags, bounds), shared_tags, bounds
    )

    identical_pairs = pairing.self_join_pairs(members, ["leader"], col("ipid")).select(
        "a", "b", lit(1.0).alias("similarity")
    )
    return identical_pairs.unionByName(
        _expand_to_address_pairs(matches, members)
    ).select(
        greatest("a", "b").alias("ip_a"), least("a", "b").alias("ip_b"), "similarity"
    )


def _group_identical_sets(distinct_pairs: DataFrame, min_tags: int) -> DataFrame:
    """Group addresses by tag set, adding the set ``size``, group ``leader`` and hash ``shard``."""
    members = group_identical_sets(distinct_pairs, "ipid", "tagid", min_tags)
    n_shards = ceil(count("*") / pairing.TILE_SIZE).alias("n_shards")
    shard_counts = broadcast_if_small(members.groupBy("leader").agg(n_shards))
    shard = pmod(xxhash64("ipid"), col("n_shards"))
    return members.join(shard_counts, "leader").withColumn("shard", shard)


def _generate_candidates(shared_tags: DataFrame, bounds: _Bounds) -> DataFrame:
    size = col("set.size")
    may_match_large = bounds.reached_by(size, lit(bounds.small_size + 1))
    signatures = materialize(
        _small_set_signatures(
            shared_tags.filter(size <= bounds.small_size), bounds
        ).unionByName(
            _large_set_signatures(shared_tags.filter(may_match_large), bounds)
        )
    )
    return (
        pairing.self_join_pairs(signatures, ["signature"], col("set"))
        .filter(
            (col("a") != col("b")) & bounds.reached_by(col("b.size"), col("a.size"))
        )
        .select("a", "b")
        .distinct()
    )


def _small_set_signatures(shared_tags: DataFrame, bounds: _Bounds) -> DataFrame:
    """Hash combinations of prefix tags, which stay selective even if all tags are frequent."""
    sorted_tags = sort_array(
        collect_list(struct("holders", xxhash64("tagid").alias("tag")))
    )
    overlap_slack = F.size("tags") - bounds.needed_overlap(col("set.size"))
    signatures = (
        shared_tags.groupBy("set")
        .agg(sorted_tags["tag"].alias("tags"))
        .filter(overlap_slack >= 0)
        .withColumn(
            "tags",
            F.slice("tags", 1, (overlap_slack + bounds.signature_tags).cast("int")),
        )
        .withColumn("signature", lit(0).cast("long"))
    )
    for n_remaining in reversed(range(bounds.signature_tags)):
        signatures = (
            signatures.select("*", posexplode_outer("tags").alias("place", "tag"))
            .filter(col("place") >= n_remaining)
            .select(
                "set",
                F.slice("tags", 1, col("place")).alias("tags"),
                xxhash64("signature", "tag").alias("signature"),
            )
        )
    return signatures.drop("tags")


def _large_set_signatures(shared_tags: DataFrame, bounds: _Bounds) -> DataFrame:
    """Hash individual prefix tags. The prefix cutoff comes from a histogram to avoid sorting tags."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set").orderBy(desc("holders"))
    )
    prefix_ends = (
        shared_tags.groupBy("set", "holders")
        .count()
        .withColumn("as_common", cumulative_count)
        .filter(col("as_common") >= bounds.needed_overlap(col("set.size")))
        .groupBy("set")
        .agg(F.max("holders").alias("prefix_end"))
    )
    return (
        shared_tags.join(broadcast_if_small(prefix_ends), "set")
        .filter(col("holders") <= col("prefix_end"))
        .select("set", xxhash64("tagid").alias("signature"))
    )


def _verify_candidates(
    candidates: DataFrame, shared_tags: DataFrame, bounds: _Bounds
) -> DataFrame:
    overlap = col("count")
    union_size = col("a.size") + col("b.size") - overlap
    return (
        candidates.join(shared_tags.select(col("set").alias("b"), "tagid"), "b")
        .join(
            shared_tags.select(col("set").alias("a"), "tagid"),
            ["a", "tagid"],
            "left_semi",
        )
        .groupBy("a", "b")
        .count()
        .filter(bounds.reached_by(overlap, union_size))
        .select("a", "b", (overlap / union_size).alias("similarity"))
    )


def _expand_to_address_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand the matched sets ``a`` and ``b`` to their member addresses with a sharded join."""
    for side in ("a", "b"):
        shards = explode(sequence(lit(0), col(f"{side}.n_shards") - 1))
        sharded_matches = matches.withColumn("leader", col(f"{side}.ipid")).withColumn(
            "shard", shards
        )
        matches = (
            pairing.spread(sharded_matches, "leader", "shard")
            .join(members.hint("merge"), ["leader", "shard"])
            .withColumn(side, col("ipid"))
            .select("a", "b", "similarity")
        )
    return matches
