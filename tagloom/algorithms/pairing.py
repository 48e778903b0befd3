"""Generate item pairs within each group without sending a large group to a single task.

A group of at most ``TILE_SIZE`` items is collected into one array. Larger groups are hashed into
tiles of about that size, and each tile pair is processed independently. Callers prune items first
and aggregate the pairs map-side, so individual pairs are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tagloom.scratch import broadcast_if_small

TILE_SIZE = 512


def find_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], tile_size: int | None = None
) -> DataFrame:
    """Return the groups that exceed the tile size, with their row count as ``width``."""
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("width"))
    return group_sizes.filter(col("width") > (tile_size or TILE_SIZE))


def self_join_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item: Column,
    *,
    max_width: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Return the group columns with each pair ``a`` > ``b`` of the group's distinct items.

    ``df`` is scanned more than once unless ``max_width`` guarantees that each group fits in a tile.
    """
    group_cols = list(group_cols)
    tile_size = tile_size or TILE_SIZE
    items = df.select(*group_cols, item.alias("item"))
    if (max_width or math.inf) <= tile_size or find_oversized_groups(
        df, group_cols, tile_size
    ).isEmpty():
        return _pairs_within_tiles(_collect_sorted_items(items, group_cols), group_cols)
    tiles = _collect_sorted_items(
        _assign_tiles(items, group_cols, tile_size), [*group_cols, "n_tiles", "tile"]
    )
    cross_tile_pairs = _pairs_across_tiles(tiles.filter(col("n_tiles") > 1), group_cols)
    return _pairs_within_tiles(tiles, group_cols).unionByName(cross_tile_pairs)


def cross_join_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Cross join the ``item``s of ``left`` (as ``a``) and ``right`` (as ``b``) per group."""
    group_cols = list(group_cols)

    def build_tiles(df: DataFrame, side: str) -> DataFrame:
        tiles = _collect_sorted_items(
            _assign_tiles(df, group_cols, TILE_SIZE), [*group_cols, "tile"]
        )
        return tiles.toDF(*group_cols, f"tile_{side}", f"items_{side}")

    tile_pairs = build_tiles(left, "a").join(build_tiles(right, "b"), group_cols)
    return (
        spread(tile_pairs, *group_cols, "tile_a", "tile_b")
        .select(*group_cols, "items_b", explode("items_a").alias("a"))
        .select(*group_cols, "a", explode("items_b").alias("b"))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, regardless of input size.

    Adaptive query execution sizes tasks by their input, which underestimates the work for rows
    that are about to be exploded.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _assign_tiles(items: DataFrame, group_cols: list[str], tile_size: int) -> DataFrame:
    oversized = broadcast_if_small(find_oversized_groups(items, group_cols, tile_size))
    n_tiles = ceil(coalesce("width", lit(1)) / tile_size)
    return items.join(oversized, group_cols, "left").withColumns(
        {"n_tiles": n_tiles, "tile": pmod(xxhash64("item"), n_tiles)}
    )


def _collect_sorted_items(items: DataFrame, keys: list[str]) -> DataFrame:
    sorted_items = sort_array(collect_list("item")).alias("items")
    return spread(items, *keys).groupBy(*keys).agg(sorted_items)


def _pairs_within_tiles(tiles: DataFrame, group_cols: list[str]) -> DataFrame:
    return tiles.select(
        *group_cols, "items", posexplode("items").alias("place", "a")
    ).select(*group_cols, "a", explode(F.slice("items", 1, col("place"))).alias("b"))


def _pairs_across_tiles(tiles: DataFrame, group_cols: list[str]) -> DataFrame:
    tile_pairs = tiles.withColumn(
        "other", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    join_keys = [*group_cols, "low", "high"]

    def build_join_side(condition: Column, items_alias: str) -> DataFrame:
        return spread(
            tile_pairs.filter(condition).select(
                *group_cols,
                least("tile", "other").alias("low"),
                greatest("tile", "other").alias("high"),
                col("items").alias(items_alias),
            ),
            *join_keys,
        )

    low_tiles = build_join_side(col("tile") < col("other"), "lows")
    high_tiles = build_join_side(col("tile") > col("other"), "highs")
    return (
        low_tiles.join(high_tiles.hint("merge"), join_keys)
        .select(*group_cols, "highs", explode("lows").alias("x"))
        .select(*group_cols, "x", explode("highs").alias("y"))
        .select(*group_cols, greatest("x", "y").alias("a"), least("x", "y").alias("b"))
    )
