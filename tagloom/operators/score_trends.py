"""Reports on daily scores: watch lists, spikes, streaks, trailing windows and network totals.

Windows over a single address or token contain one row per day, so their size is bounded by the
number of days, even for a hot address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    get,
    inline,
    inline_outer,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tagloom.functions.addresses import network_name, network_start
from tagloom.operators.profiles import PROFILE_KEY, daily_tokens
from tagloom.operators.scoring import (
    HIGH_SCORE,
    eligible_profiles,
    sum_points,
    with_points,
)
from tagloom.operators.slices import on_real_days
from tagloom.scratch import broadcast_if_small


def top_scored(scores: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's ``top_n`` scores with the previous calendar day's score.

    Ties are broken by address. Each Spark task keeps only its first ``top_n`` rows per day before
    the shuffle by day.
    """
    previous_day_window = _ip_day_window().rangeBetween(-1, -1)
    rank_window = Window.partitionBy("tag_time").orderBy(desc("score"), "ip")
    return (
        scores.withColumn("previous_score", F.max("score").over(previous_day_window))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("tag_time", "place", "ip", "score", "previous_score")
    )


def score_spikes(
    scores: DataFrame,
    min_increase: int = 15,
    lookback_days: int = 7,
    min_prior: int = 3,
) -> DataFrame:
    """Find scores at least ``min_increase`` above the address's trailing mean.

    The mean covers only the scored days among the previous ``lookback_days``.
    """
    lookback_window = _ip_day_window().rangeBetween(-lookback_days, -1)
    n_prior = col("n_prior")
    prior_sum = col("prior_sum")
    return (
        scores.withColumns(
            {
                "n_prior": count("*").over(lookback_window),
                "prior_sum": F.sum("score").over(lookback_window),
            }
        )
        .filter(
            (n_prior >= min_prior)
            & ((col("score") - min_increase) * n_prior >= prior_sum)
        )
        .select(
            *PROFILE_KEY,
            "score",
            n_prior,
            try_divide(prior_sum, n_prior).alias("baseline"),
        )
    )


def high_score_streaks(
    scores: DataFrame, high_score: int = HIGH_SCORE, min_days: int = 3
) -> DataFrame:
    """Find each address's runs of consecutive high-scoring days, with their ``peak_score``."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date(_day()) - row_number().over(_ip_day_window())
    return (
        scores.filter(col("score") >= high_score)
        .withColumn("streak", streak_id)
        .groupBy("ip", "streak")
        .agg(
            F.min(_day()).cast("string").alias("first_day"),
            F.max(_day()).cast("string").alias("last_day"),
            count("*").alias("n_days"),
            F.max("score").alias("peak_score"),
        )
        .filter(col("n_days") >= min_days)
        .drop("streak")
    )


def trailing_scores(
    tags: DataFrame, scorecard: DataFrame, window_days: int = 7
) -> DataFrame:
    """Score addresses over the ``window_days`` ending on each day in the table (``end_day``).

    An observation is valid only until its token is next observed, so each token counts once per
    window. This allows pre-aggregating by address and day before exploding into windows.
    """
    observed_days = sort_array(collect_set(_day())).alias("days")
    tokens = daily_tokens(tags).groupBy("ip", "token").agg(observed_days)
    days_until_next = datediff(get("days", col("place") + 1), "day")
    token_intervals = (
        with_points(tokens, scorecard)
        .select("*", posexplode("days").alias("place", "day"))
        .withColumn("lasts", coalesce(days_until_next, lit(window_days)))
    )

    def aggregate_for_offset(offset: int) -> Column:
        is_active = col("lasts") > offset
        return struct(
            date_add("day", offset).alias("tag_time"),
            count_if(is_active).alias("tokens"),
            F.sum(when(is_active, col("points")).otherwise(0)).alias("points"),
        )

    partial_totals = (
        token_intervals.groupBy("ip", "day")
        .agg(array(*map(aggregate_for_offset, range(window_days))).alias("shares"))
        .repartition("ip")
        .select("ip", inline_outer("shares"))
    )
    window_scores = eligible_profiles(
        partial_totals,
        F.sum("tokens"),
        count("*").alias("active_days"),
        F.sum("points").alias("score"),
    )
    end_days = broadcast_if_small(
        on_real_days(tags).select(col("dt").alias("end_day")).distinct()
    )
    return window_scores.join(
        end_days, col("tag_time") == col("end_day").try_cast("date")
    ).select("ip", "end_day", "n_tokens", "active_days", "score")


def subnet_rollup(
    scores: DataFrame,
    prefix_lens: Sequence[int] = (24, 16, 8, 0),
    high_score: int = HIGH_SCORE,
) -> DataFrame:
    """Aggregate daily scores by subnet at each prefix length, rolling up from the longest."""
    subnet_start = network_start(col("ip_long"), max(prefix_lens)).alias("narrow_start")
    subnet_totals = scores.groupBy("tag_time", subnet_start).agg(
        count("*").alias("n_ips"),
        count_if(col("score") >= high_score).alias("n_high"),
        F.sum("score").alias("score_sum"),
        F.max("score").alias("max_score"),
    )
    supernets = [
        struct(
            network_start(col("narrow_start"), prefix_len).alias("start"),
            lit(prefix_len).alias("prefix_len"),
        )
        for prefix_len in prefix_lens
    ]
    sum_cols = ("n_ips", "n_high", "score_sum")
    network = network_name(col("start"), col("prefix_len")).alias("network")
    return (
        subnet_totals.select("*", inline(array(*supernets)))
        .groupBy("tag_time", "start", "prefix_len")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.max("max_score").alias("max_score"),
        )
        .select("tag_time", network, "prefix_len", *sum_cols, "max_score")
    )


def score_changes(profiles: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Diff two days' profiles, labelling each change with a create, update or delete ``action``.

    ``profiles`` is the output of ``scoring.score_profiles``. The result has ``old_score`` and the
    new day's columns, which are null for a delete.
    """
    old_profiles = profiles.filter(col("tag_time") == old_day).select(
        "ip", col("score").alias("old_score"), col("tokens").alias("old_tokens")
    )
    action = (
        when(col("old_tokens").isNull(), "create")
        .when(col("tokens").isNull(), "delete")
        .when(col("tokens") != col("old_tokens"), "update")
    )
    return (
        old_profiles.join(profiles.filter(col("tag_time") == new_day), "ip", "full")
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .drop("old_tokens", "tokens")
    )


def score_change_reasons(
    token_points: DataFrame, old_day: str, new_day: str
) -> DataFrame:
    """Break down each address's score change between two days by the tags whose points differ.

    The sum of ``new_points - old_points`` for an address equals the change in its score.
    """
    periods = {"old": col("tag_time") == old_day, "new": col("tag_time") == new_day}
    period_points = token_points.filter(periods["old"] | periods["new"])

    def sum_by_period(column: str) -> list[Column]:
        return [
            F.sum(when(in_period, col(column))).alias(f"{name}_{column}")
            for name, in_period in periods.items()
        ]

    scores = sum_points(period_points).groupBy("ip").agg(*sum_by_period("score"))
    return (
        period_points.groupBy("ip", "tag")
        .agg(*sum_by_period("points"))
        .fillna(0)
        .filter(col("old_points") != col("new_points"))
        .join(scores.filter(col("old_score") != col("new_score")), "ip")
    )


def score_stability(
    scores: DataFrame, bin_width: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Measure the drift of each day's score distribution from the previous ``lookback_days``.

    ``psi`` is the population stability index over score bins, smoothed by adding 0.5 to the counts
    of each bin in use. A value above 0.25 usually means a feed or scorecard has changed.
    """
    is_current_day = col("age") == 0
    bin_counts = (
        scores.groupBy(
            _day().alias("day"), floor(col("score") / bin_width).alias("band")
        )
        .count()
        .withColumn("age", explode(lit(list(range(lookback_days + 1)))))
        .groupBy(date_add("day", "age").cast("string").alias("tag_time"), "band")
        .agg(
            F.sum(is_current_day.cast("int") * col("count")).alias("n_scored"),
            F.sum((~is_current_day).cast("int") * col("count")).alias("n_before"),
        )
    )
    count_cols = ("n_scored", "n_before")
    actual, expected = (
        (col(count_col) + 0.5)
        / F.sum(col(count_col) + 0.5).over(Window.partitionBy("tag_time"))
        for count_col in count_cols
    )
    return (
        bin_counts.withColumn("psi", (actual - expected) * log(actual / expected))
        .groupBy("tag_time")
        .agg(*[F.sum(name).alias(name) for name in (*count_cols, "psi")])
        .filter(least(*count_cols) > 0)
    )


def _day() -> Column:
    return col("tag_time").try_cast("date")


def _ip_day_window() -> WindowSpec:
    return Window.partitionBy("ip").orderBy(unix_date(_day()))
