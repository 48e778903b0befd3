"""Maintain the scorecard: apply effective-dated revisions, evaluate proposals and find rule gaps.

The operators take distinct tokens with their tags and current points, as returned by
``scoring.daily_token_points``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagloom.operators.profiles import PROFILE_KEY
from tagloom.operators.scoring import HIGH_SCORE, sum_points
from tagloom.scratch import broadcast_if_small

ADOPTED_CARD = "live"
CARDS_PER_PASS = 16


def scorecard_checksum(scorecard: DataFrame) -> str:
    """Return an order-independent checksum of the scorecard's rules."""
    rule_hash = xxhash64("tagid", "points").cast("decimal(38, 0)")
    return str(scorecard.agg(F.sum(rule_hash)).first()[0])


def dated_scores(
    token_points: DataFrame, revisions: DataFrame, card: str = ADOPTED_CARD
) -> DataFrame:
    """Return each profile's ``base_score`` and its ``score`` with the points effective that day."""
    revision_window = Window.partitionBy("tagid").orderBy("valid_from", "revision_id")
    intervals = revisions.filter(col("card") == card).select(
        "tagid",
        col("points").alias("revised"),
        "valid_from",
        lead("valid_from").over(revision_window).alias("replaced_on"),
    )
    day = col("tag_time").cast("date")
    is_effective = (
        (col("tag") == col("tagid"))
        & (col("valid_from") <= day)
        & (col("replaced_on").isNull() | (day < col("replaced_on")))
    )
    revised_score = F.sum(coalesce("revised", "points")).alias("revised")
    return sum_points(
        token_points.join(intervals, is_effective, "left"), revised_score
    ).select(
        *PROFILE_KEY, col("score").alias("base_score"), col("revised").alias("score")
    )


def compare_scorecards(
    token_points: DataFrame, revisions: DataFrame, high_score: int = HIGH_SCORE
) -> DataFrame:
    """Report how each scorecard would change each day's scores and high-scoring addresses.

    Scorecards are few and manually maintained. They are pivoted into columns so that a single
    aggregation scores a profile under many scorecards without duplicating its token rows.
    """
    cards = sorted(row.card for row in revisions.select("card").distinct().collect())
    if not cards:
        return _compare(token_points, revisions, [ADOPTED_CARD], high_score).limit(0)
    batch_results = [
        _compare(
            token_points, revisions, cards[start : start + CARDS_PER_PASS], high_score
        )
        for start in range(0, len(cards), CARDS_PER_PASS)
    ]
    return reduce(DataFrame.unionByName, batch_results)


def scorecard_coverage(token_points: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Report each rule's score contribution, including unused rules and tags without a rule."""
    # The struct join key forces both sides to reshuffle, which lets AQE split a skewed profile.
    profile_key = struct(*PROFILE_KEY).alias("profile")
    usage = (
        token_points.groupBy(profile_key, "tag")
        .agg(count("*").alias("n_tokens"))
        .join(sum_points(token_points).select(profile_key), "profile")
        .groupBy("tag")
        .agg(count("*").alias("n_profiles"), F.sum("n_tokens").alias("n_tokens"))
    )
    rules = scorecard.select(col("tagid").alias("tag"), "points")
    return (
        rules.join(usage, "tag", "full")
        .fillna(0, ["n_profiles", "n_tokens"])
        .withColumn("total_points", col("n_tokens") * coalesce("points", lit(0)))
    )


def high_score_lift(
    token_points: DataFrame, scorecard: DataFrame, high_score: int = HIGH_SCORE
) -> DataFrame:
    """Compute the lift in high-score rate over the baseline for each tag without a rule."""
    n_high = count_if(col("score") >= high_score)
    scores = broadcast_if_small(sum_points(token_points).select(*PROFILE_KEY, "score"))
    baseline_rate = scores.agg(try_divide(n_high, count("*"))).scalar()
    unmatched_tokens = token_points.join(
        scorecard.select(col("tagid").alias("tag")), "tag", "left_anti"
    )
    return (
        unmatched_tokens.select(*PROFILE_KEY, "tag")
        .distinct()
        .join(scores, PROFILE_KEY)
        .groupBy("tag")
        .agg(count("*").alias("n_profiles"), n_high.alias("n_high"))
        .withColumn("confidence", col("n_high") / col("n_profiles"))
        .withColumn("lift", try_divide("confidence", baseline_rate))
    )


def _compare(
    token_points: DataFrame, revisions: DataFrame, cards: list[str], high_score: int
) -> DataFrame:
    card_cols = {card: f"card_{index}" for index, card in enumerate(cards)}
    revision_order = struct("valid_from", "revision_id")
    latest_points = revisions.groupBy(col("tagid").alias("tag")).agg(
        *[
            max_by("points", when(col("card") == card, revision_order)).alias(column)
            for card, column in card_cols.items()
        ]
    )
    scores = sum_points(
        token_points.join(latest_points, "tag", "left"),
        *[
            F.sum(coalesce(column, "points")).alias(column)
            for column in card_cols.values()
        ],
    )

    def aggregate_impact(card: str) -> Column:
        old, new = col("score"), col(card_cols[card])
        return struct(
            lit(card).alias("card"),
            "tag_time",
            count("*").alias("n_scored"),
            count_if(new != old).alias("n_changed"),
            count_if((old < high_score) & (new >= high_score)).alias("n_raised"),
            count_if((old >= high_score) & (new < high_score)).alias("n_cleared"),
            F.sum(new - old).alias("score_delta"),
        )

    impact_metrics = array(*map(aggregate_impact, cards)).alias("effects")
    return scores.groupBy("tag_time").agg(impact_metrics).select(inline("effects"))
