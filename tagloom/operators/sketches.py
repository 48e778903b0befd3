"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from tagloom.operators.slices import between_days, on_real_days, filter_tagged_rows

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
REACH_PRECISION = 14


def reach_summaries(tags: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (``summary``) of addresses per tag and valid date."""
    # Hash first so that empty strings, which the sketch ignores, are still counted.
    sketch = hll_sketch_agg(xxhash64("ipid"), REACH_PRECISION)
    return (
        filter_tagged_rows(on_real_days(tags))
        .groupBy("tagid", "dt")
        .agg(sketch.alias("summary"))
    )


def reach_between(
    sketches: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Estimate the distinct address count (``n_ips``) per tag over a date range."""
    estimate = hll_sketch_estimate(hll_union_agg("summary")).alias("n_ips")
    return between_days(sketches, first_day, last_day).groupBy("tagid").agg(estimate)


def trailing_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct addresses per tag for each sketch's day and its trailing window."""
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("summary"))
    window_end = date_add(col("dt").cast("date"), col("age")).cast("string")
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("tagid", window_end.alias("dt"))
        .agg(
            F.max(daily_estimate).alias("day_ips"),
            hll_sketch_estimate(hll_union_agg("summary")).alias("week_ips"),
        )
        .filter(col("day_ips").isNotNull())
    )


def score_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each day's approximate ``score`` per percentile ``pct``, with the exact ``n_scored``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("score", probabilities, math.ceil(1 / rank_error))
    return (
        scores.groupBy("tag_time")
        .agg(
            count("*").alias("n_scored"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("tag_time", "n_scored", explode("quantiles").alias("pct", "score"))
        .select("tag_time", "pct", "n_scored", "score")
    )


def heavy_hitters(
    tags: DataFrame, fields: Sequence[str] = ("ipid", "tagid"), min_share: float = 0.002
) -> DataFrame:
    """Find values in more than ``min_share`` of the non-null rows, per valid date and ``field``.

    Each task keeps one frequent-items sketch per day and field, and only sketches are shuffled.
    They overcount by less than ``min_share / 5``, so a cutoff of ``0.75 * min_share`` returns
    every heavy hitter and no value with a share below ``min_share / 2``.
    """
    cutoff_share = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("field_value"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(16 / min_share)),
    )
    return (
        on_real_days(tags)
        .unpivot("dt", list(fields), "field", "field_value")
        .filter(col("field_value").isNotNull())
        .groupBy("dt", "field")
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(
            "dt", "field", inline("top").alias("field_value", "est_rows"), "n_total"
        )
        .filter(col("est_rows") > cutoff_share * col("n_total"))
    )
