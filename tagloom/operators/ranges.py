"""Match addresses against a large list of nested and overlapping ranges using only equi-joins.

Every range is split into aligned blocks of 1, 16, 256, ... addresses, and each block keeps only its
narrowest range. An address belongs to exactly one block of each size, so it needs eight lookups
regardless of the number of ranges or how deeply they overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from tagloom.functions.addresses import LAST_ADDRESS, network_name
from tagloom.scratch import broadcast_if_small, materialize

_STEP_BITS = 4
_BLOCK_BITS = range(0, 32, _STEP_BITS)


def with_narrowest_range(
    df: DataFrame, ranges: DataFrame, columns: Sequence[str] = ("holder",)
) -> DataFrame:
    """Add ``range_id`` and ``columns`` from the narrowest range containing each row's ``ip_long``.

    Ties are broken by the smallest id, and unmatched rows get nulls. Input rows must be distinct.
    """
    lookup_keys = array(
        *[_block_key(bits, shiftright("ip_long", bits)) for bits in _BLOCK_BITS]
    )
    blocks = broadcast_if_small(_narrowest_per_block(ranges, columns))
    candidate = when(col("range_id").isNotNull(), struct("width", "range_id", *columns))
    return (
        df.withColumn("block", explode(lookup_keys))
        .join(blocks, "block", "left")
        .filter(
            col("range_id").isNotNull()
            | (col("block") == _block_key(0, col("ip_long")))
        )
        .groupBy(*df.columns)
        .agg(F.min(candidate).alias("chosen"))
        .select(*df.columns, "chosen.*")
        .drop("width")
    )


def drop_excluded_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``ip_long`` is outside all ranges flagged ``is_excluded``."""
    matched = with_narrowest_range(df, ranges.filter("is_excluded"), columns=())
    return matched.filter(col("range_id").isNull()).drop("range_id")


def collapse_to_cidr_blocks(addresses: DataFrame, value_col: str) -> DataFrame:
    """Collapse distinct ``ip_long`` addresses into the fewest CIDR blocks that cover them exactly.

    Returns ``network``, ``n_addresses`` and the maximum of ``value_col``. Full blocks are found one
    octet at a time, and a full block is emitted unless its sibling is also full.
    """
    max_value = F.max(value_col).alias(value_col)
    bits = col("bits")
    full_blocks = [
        materialize(addresses.selectExpr("0 AS bits", "ip_long AS number", value_col))
    ]
    for base in (0, 8, 16, 24):
        base_blocks = full_blocks[-1].filter(bits == base)
        if base_blocks.isEmpty():
            break
        supernets = (
            base_blocks.withColumn(
                "bits", explode(lit(list(range(base + 1, base + 9))))
            )
            .groupBy("bits", expr(f"shiftright(number, bits - {base}) AS number"))
            .agg(max_value, count("*").alias("n_units"))
        )
        full_blocks.append(
            materialize(
                supernets.filter(f"n_units = 1 << bits - {base}").drop("n_units")
            )
        )
    return (
        reduce(DataFrame.unionByName, full_blocks)
        .groupBy("bits", shiftright("number", 1))
        .agg(F.min("number").alias("number"), max_value, count("*").alias("n_halves"))
        .filter(col("n_halves") == 1)
        .select(
            network_name(expr("number << bits"), 32 - bits).alias("network"),
            expr("1L << bits AS n_addresses"),
            value_col,
        )
    )


def _block_key(bits: Column | int, block_index: Column) -> Column:
    """Encode the index and size of a block of ``2**bits`` addresses as a single join key."""
    return block_index * 32 + bits


def _narrowest_per_block(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    first = col("first_addr")
    last = col("last_addr")
    valid_ranges = ranges.filter(
        (first <= last) & (last >= 0) & (first <= LAST_ADDRESS)
    )
    width = last.cast("decimal(20,0)") - first
    ranges_by_block_size = valid_ranges.withColumn("width", width).select(
        struct("width", "range_id", *columns).alias("choice"),
        greatest(first, lit(0)).alias("start"),
        (least(last, lit(LAST_ADDRESS)) + 1).alias("stop"),
        explode(lit(list(_BLOCK_BITS))).alias("bits"),
    )
    bits = col("bits")
    block_index = col("number")
    fanout = 2**_STEP_BITS

    def is_contained(block: Column, size_bits: Column) -> Column:
        starts_inside = call_function("shiftleft", block, size_bits) >= col("start")
        return starts_inside & (
            call_function("shiftleft", block + 1, size_bits) <= col("stop")
        )

    # A block is needed if its parent extends beyond the range, which happens only near either end.
    first_block = call_function("shiftright", col("start"), bits)
    last_block = call_function("shiftright", col("stop") - 1, bits)
    boundary_blocks = array_union(
        sequence(first_block, least(first_block + fanout, last_block)),
        sequence(greatest(last_block - fanout, first_block), last_block),
    )
    is_parent_contained = (bits < _BLOCK_BITS[-1]) & is_contained(
        shiftright(block_index, _STEP_BITS), bits + _STEP_BITS
    )
    return (
        ranges_by_block_size.withColumn("number", explode(boundary_blocks))
        .filter(is_contained(block_index, bits) & ~is_parent_contained)
        .groupBy(_block_key(bits, block_index).alias("block"))
        .agg(F.min("choice").alias("choice"))
        .select("block", "choice.*")
    )
