"""Evaluate all segments (saved tag searches) with a single join on tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets
from tagloom.operators.slices import entity_tag_pairs, filter_tagged_rows
from tagloom.scratch import broadcast_if_small, materialize

_TAG_LIST_COLUMNS = ("all_of", "any_of", "none_of")


def segment_members(tags: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the addresses matching each segment's ``all_of``, ``any_of`` and ``none_of`` lists.

    An address joins only to segments that reference one of its tags. Segments that require no tag
    must join to every address, so they and all addresses get a null sentinel tag as a join key.
    """
    address_tags = (
        filter_tagged_rows(tags)
        .select("ipid", explode(array("tagid", lit(None))).alias("tagid"))
        .distinct()
    )
    terms = broadcast_if_small(_search_terms(segments))
    return (
        address_tags.join(terms, col("tagid").eqNullSafe(col("term")))
        .groupBy("segment_id", "ipid", "n_required", "needs_any")
        .agg(*[count_if(name).alias(name) for name in _TAG_LIST_COLUMNS])
        .filter(
            (col("all_of") == col("n_required"))
            & ((col("any_of") > 0) | ~col("needs_any"))
            & (col("none_of") == 0)
        )
        .select("segment_id", "ipid")
    )


def segment_overlap(members: DataFrame) -> DataFrame:
    """Compute the shared address count and overlap metrics for each pair of overlapping segments.

    ``similarity`` is the Jaccard index; ``containment`` is the shared fraction of the smaller one.
    """
    memberships = materialize(entity_tag_pairs(members, tag="segment_id"))
    segment_ids = [col(name).cast("long") for name in PAIR_COLUMNS]
    n_shared = col("count_ab")
    return count_baskets(Baskets(memberships)).pairs.select(
        greatest(*segment_ids).alias("segment_a"),
        least(*segment_ids).alias("segment_b"),
        n_shared.alias("n_shared"),
        (n_shared / (col("count_a") + col("count_b") - n_shared)).alias("similarity"),
        (n_shared / least("count_a", "count_b")).alias("containment"),
    )


def _search_terms(segments: DataFrame) -> DataFrame:
    """Return one row per segment and referenced tag (``term``), with a membership flag per list."""

    def normalize_tag_list(name: str) -> Column:
        return array_distinct(array_compact(coalesce(name, array()))).alias(name)

    normalized = segments.select(
        "segment_id", *map(normalize_tag_list, _TAG_LIST_COLUMNS)
    )
    included_tags = concat("all_of", "any_of")
    join_tags = when(size(included_tags) > 0, included_tags).otherwise(array(lit(None)))
    return normalized.withColumn(
        "term", explode(array_union(join_tags, "none_of"))
    ).select(
        "segment_id",
        "term",
        size("all_of").alias("n_required"),
        (size("any_of") > 0).alias("needs_any"),
        *[array_contains(name, col("term")).alias(name) for name in _TAG_LIST_COLUMNS],
    )
