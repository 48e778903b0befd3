"""Data quality checks for tags: malformed rows, duplicates, address classes and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, when

from tagloom.algorithms.load import split_skewed_keys
from tagloom.functions.addresses import (
    LEGACY_RANGES,
    PRIVATE_RANGES,
    in_ranges,
    ipv4_to_long,
    is_ipv4,
)
from tagloom.functions.days import is_valid_day
from tagloom.functions.tokens import is_tag_code, tag_family
from tagloom.operators.slices import on_real_days, filter_tagged_rows
from tagloom.sources import schemas


def with_quarantine_reason(tags: DataFrame) -> DataFrame:
    """Add the first ``reason`` a row would break or distort scoring, or null if it is valid."""
    checks = {
        "bad_day": is_valid_day(col("dt")),
        "bad_address": is_ipv4("ipid"),
        "bad_tag": is_tag_code("tagid"),
        "bad_weight": col("tagweight").isNull()
        | ~(col("tagweight").contains(":") | col("tagweight").contains(",")),
    }
    failures = [
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in checks.items()
    ]
    return tags.withColumn("reason", coalesce(*failures))


def deduplicate_tag_rows(tag_feed: DataFrame) -> DataFrame:
    """Deduplicate tag rows, adding ``n_copies`` and ``first_loaded_at``."""
    aggregates = count("*").alias("n_copies"), F.min("loaded_at").alias(
        "first_loaded_at"
    )
    # Most rows are distinct, so map-side aggregation would hold a whole file in memory.
    regular_rows, skewed_rows = split_skewed_keys(tag_feed, *schemas.TAGS)
    deduplicated = regular_rows.groupBy(*schemas.TAGS).agg(*aggregates)
    return (
        deduplicated
        if skewed_rows is None
        else deduplicated.unionByName(
            skewed_rows.groupBy(*schemas.TAGS).agg(*aggregates)
        )
    )


def address_classes(tags: DataFrame) -> DataFrame:
    """Return each ``ipid``'s numeric value, its class, and whether it passes the legacy filter."""
    ip_long = col("ip_long")
    return (
        tags.filter(col("ipid").isNotNull())
        .groupBy("ipid")
        .agg(ipv4_to_long("ipid").alias("ip_long"), count("*").alias("n_rows"))
        .select(
            "ipid",
            ip_long,
            when(ip_long.isNull(), "invalid")
            .when(in_ranges(ip_long, PRIVATE_RANGES), "private")
            .otherwise("public")
            .alias("address_class"),
            (ip_long.isNotNull() & ~in_ranges(ip_long, LEGACY_RANGES)).alias(
                "legacy_kept"
            ),
            "n_rows",
        )
    )


def find_tag_conflicts(tags: DataFrame) -> DataFrame:
    """Find profiles where multiple levels or weights would score a tag family more than once."""
    levels = (
        filter_tagged_rows(on_real_days(tags))
        .filter(is_tag_code("tagid"))
        .select(*schemas.TAGS)
        .distinct()
        .groupBy("ipid", "dt", "tagid")
        .agg(count("*").alias("n_weights"))
    )
    return (
        levels.groupBy("ipid", "dt", tag_family("tagid").alias("family"))
        .agg(
            F.sum("n_weights").alias("n_entries"),
            count("*").alias("n_levels"),
            count_if(col("n_weights") > 1).alias("n_reweighted"),
        )
        .filter(col("n_entries") > 1)
    )


def feed_completeness(tag_feed: DataFrame) -> DataFrame:
    """Count each day's distinct rows by first-arrival ``delay_days``, with the cumulative share."""
    delay = datediff(col("first_loaded_at").cast("date"), col("dt").cast("date"))
    day_window = Window.partitionBy("dt")
    cumulative_count = F.sum("n_rows").over(day_window.orderBy("delay_days"))
    return (
        deduplicate_tag_rows(filter_tagged_rows(on_real_days(tag_feed)))
        .groupBy("dt", delay.alias("delay_days"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("n_rows").over(day_window)
        )
    )
