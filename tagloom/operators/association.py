"""Association rules between pairs of tags.

Each pair appears once, with the greater tag first. Given N baskets, of which nA contain ``tag_a``, nB
contain ``tag_b`` and nAB contain both, support is nAB/N and the two confidences are nAB/nA and nAB/nB.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tagloom.algorithms.pairing import self_join_pairs
from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets, count_rows
from tagloom.scratch import materialize

COUNTING_MODES = ("entities", "rows")
RULE_COLUMNS = (*PAIR_COLUMNS, "support", "confidence_ab", "confidence_ba")


@dataclass(frozen=True)
class Thresholds:
    """Lower bounds for a strong rule: exclusive for support and both confidences, inclusive for count."""

    min_support: float = 0.01
    min_confidence: float = 0.5
    min_count: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError(
                "the support and confidence thresholds must lie between 0 and 1"
            )
        if self.min_count < 1:
            raise ValueError("the count threshold must be at least 1")

    def is_frequent(
        self, count_col: str, n_baskets: Column | str = "n_baskets"
    ) -> Column:
        """Return whether ``count_col`` passes the support and count thresholds."""
        has_support = try_divide(count_col, n_baskets) > self.min_support
        return has_support & (col(count_col) >= self.min_count)

    def needed_count(self) -> Column:
        """Return a lower bound on a strong pair's count, given one tag's ``n_tag`` and ``n_baskets``."""

        def min_count_above(total_col: str, ratio: float) -> Column:
            floor_count = floor(col(total_col) * ratio)
            return when(floor_count / col(total_col) > ratio, floor_count).otherwise(
                floor_count + 1
            )

        return greatest(
            min_count_above("n_tag", self.min_confidence),
            min_count_above("n_baskets", self.min_support),
        )

    def is_strong(self) -> Column:
        """Return whether a row from ``with_metrics`` passes all thresholds."""
        lower_confidence = least("confidence_ab", "confidence_ba")
        return (
            (col("count_ab") >= self.min_count)
            & (col("support") > self.min_support)
            & (lower_confidence > self.min_confidence)
        )


DEFAULT_THRESHOLDS = Thresholds()


def tag_frequency(pairs: DataFrame) -> DataFrame:
    """Count rows (``tag_count``) and addresses (``ip_count``) per tag, with the total ``n_entities``."""
    counts = count("*").alias("tag_count"), count_distinct("ipid").alias("ip_count")
    return Baskets(pairs).per_tag(*counts).withColumnRenamed("n_baskets", "n_entities")


def candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return all tag pairs with each tag's address count, whether or not they co-occur.

    Output size is quadratic in the vocabulary size and independent of the row count. This is a
    report for a closed vocabulary and is not needed for rule mining. Tags are hashed into small
    tiles, and each pair of tiles is joined in its own task.
    """
    counts = materialize(
        pairs.distinct().groupBy("tagid").count().withColumn("all", lit(0))
    )
    return self_join_pairs(
        counts, ["all"], struct("tagid", "count"), tile_size=32
    ).select(
        col("a.tagid").alias("tag_a"),
        col("b.tagid").alias("tag_b"),
        col("a.count").alias("count_a"),
        col("b.count").alias("count_b"),
    )


def with_metrics(pair_stats: DataFrame) -> DataFrame:
    """Add unrounded ``support`` and both confidences to pair statistics, and drop ``n_baskets``."""
    count_ab = col("count_ab").cast("double")
    return pair_stats.withColumns(
        {
            "support": count_ab / col("n_baskets"),
            "confidence_ab": count_ab / col("count_a"),
            "confidence_ba": count_ab / col("count_b"),
        }
    ).drop("n_baskets")


def rule_metrics(baskets: Baskets) -> DataFrame:
    """Return counts and metrics for all co-occurring pairs, without applying thresholds."""
    return with_metrics(count_baskets(baskets).pairs)


def filter_strong_rules(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rows from ``with_metrics`` that pass the thresholds."""
    return metrics.filter(thresholds.is_strong())


def mine_rules(
    baskets: Baskets,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    counting: str = "entities",
    *,
    read_once: bool = False,
) -> DataFrame:
    """Return counts and metrics for the pairs that pass the thresholds.

    With ``counting="rows"``, duplicate rows multiply, so a pair's count can exceed its tag counts and
    ratios may exceed 1. See ``count_baskets`` for ``read_once``.
    """
    if counting not in COUNTING_MODES:
        raise ValueError(f"counting must be one of {COUNTING_MODES}, not {counting!r}")
    if counting == "rows":
        counts = count_rows(baskets, thresholds.min_support, read_once=read_once)
    else:
        min_pair_count = thresholds.needed_count()
        counts = count_baskets(
            baskets, thresholds.min_count, needed=min_pair_count, read_once=read_once
        )
    return filter_strong_rules(with_metrics(counts.pairs), thresholds)


def to_directed_rules(rules: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit a row per rule direction: ``tagid``, ``other``, ``n_tag``, ``n_other`` and ``confidence``."""

    def build_directed_rule(src: str, dst: str) -> Column:
        return struct(
            col(f"tag_{src}").alias("tagid"),
            col(f"tag_{dst}").alias("other"),
            col(f"count_{src}").alias("n_tag"),
            col(f"count_{dst}").alias("n_other"),
            col(f"confidence_{src}{dst}").alias("confidence"),
        )

    return rules.select(
        inline(array(build_directed_rule("a", "b"), build_directed_rule("b", "a"))),
        *passthrough_cols,
    )
