"""Find consecutive-day periods (gaps and islands) using 64-day bitmasks instead of daily rows.

Masks are aggregated map-side, so each key yields one compact row per 64 days regardless of its row
count, and the window that merges periods across masks processes only a few rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    length,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)


def find_consecutive_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first`` and ``last`` date of each period of consecutive ``day``s per key."""
    masks = (
        df.withColumn("bit", pmod(unix_date("day"), 64))
        .groupBy(*keys, date_sub("day", "bit").alias("origin"))
        .agg(expr("bit_or(shiftleft(1L, bit)) AS days"))
    )
    window = Window.partitionBy(*keys).orderBy("origin")

    def get_adjacent_mask(offset: int) -> Column:
        is_adjacent = lead("origin", offset).over(window) == date_add(
            "origin", 64 * offset
        )
        return when(is_adjacent, lead("days", offset).over(window)).otherwise(0)

    boundaries = masks.withColumns(
        {"before": get_adjacent_mask(-1), "after": get_adjacent_mask(1)}
    ).select(
        *keys,
        "origin",
        expr("days & ~(shiftleft(days, 1) | shiftrightunsigned(before, 63)) AS starts"),
        expr("days & ~(shiftrightunsigned(days, 1) | shiftleft(after, 63)) AS ends"),
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    start_in_mask = _latest_day(expr("starts & shiftrightunsigned(-1L, 63 - bit)"))
    return (
        boundaries.withColumn(
            "earlier_start", F.max(_latest_day(col("starts"))).over(preceding_window)
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("ends", "bit") == 1)
        .select(
            *keys,
            coalesce(start_in_mask, "earlier_start").alias("first"),
            date_add("origin", "bit").alias("last"),
        )
    )


def _latest_day(mask: Column) -> Column:
    """Return the date of the mask's highest set bit, or null for an empty mask."""
    return when(mask != 0, date_add("origin", length(F.bin(mask)) - 1))
