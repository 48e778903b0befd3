"""Point-in-time score lookups for notes and analyst decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lag, lead

from tagloom.functions.days import is_valid_day
from tagloom.operators.profiles import PROFILE_KEY, daily_tokens, earliest_arrivals
from tagloom.operators.scoring import running_scores, with_points
from tagloom.scratch import broadcast_if_small, materialize


def with_score_as_of(df: DataFrame, scores: DataFrame, day_col: str) -> DataFrame:
    """Add the ``tag_time`` and ``score`` of each ``ip``'s latest daily score as of ``day_col``.

    Both are null if no score exists or the date is invalid. Each score is valid until the next, so
    ``df`` needs no window function, and a hot address becomes a skewed join that Spark can split.
    """
    valid_until = lead("tag_time").over(Window.partitionBy("ip").orderBy("tag_time"))
    matching_scores = scores.join(
        broadcast_if_small(df.select("ip").distinct()), "ip", "left_semi"
    )
    intervals = matching_scores.select(
        col("ip").alias("scored"), "tag_time", "score", valid_until.alias("until")
    )
    join_condition = (
        (col("ip") == col("scored"))
        & is_valid_day(col(day_col))
        & (col("tag_time") <= col(day_col))
        & (col("until").isNull() | (col(day_col) < col("until")))
    )
    return df.join(broadcast_if_small(intervals), join_condition, "left").drop(
        "scored", "until"
    )


def replay_scores(
    verdicts: DataFrame, tag_feed: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Join each verdict to the latest day that had a score from the rows loaded by ``decided_at``.

    ``known_score`` is that ``tag_time``'s score at decision time, and ``final_score`` is its score
    from all rows. All three are null if no day had a score yet.
    """
    decision_times = materialize(
        verdicts.select(col("ipid").alias("ip"), "decided_at").distinct()
    )
    verdict_ips = broadcast_if_small(decision_times.select("ip").distinct())
    tokens = earliest_arrivals(
        daily_tokens(tag_feed, "loaded_at").join(verdict_ips, "ip", "left_semi")
    )
    latest_first_window = Window.partitionBy(*PROFILE_KEY).orderBy(desc("loaded_at"))
    score_history = materialize(
        running_scores(with_points(tokens, scorecard)).withColumns(
            {
                "until": lag("loaded_at").over(latest_first_window),
                "final_score": first("score").over(latest_first_window),
            }
        )
    )

    is_loaded = col("loaded_at") <= col("decided_at")
    first_score_times = score_history.groupBy(*PROFILE_KEY).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    as_of_scores = (
        decision_times.join(broadcast_if_small(first_score_times), "ip")
        .filter(is_loaded)
        .groupBy("ip", "decided_at")
        .agg(F.max("tag_time").alias("tag_time"))
        .transform(materialize)
        .join(score_history, PROFILE_KEY)
        .filter(
            is_loaded & (col("until").isNull() | (col("decided_at") < col("until")))
        )
        .selectExpr(
            "ip AS ipid",
            "decided_at",
            "tag_time",
            "score AS known_score",
            "final_score",
        )
    )
    return verdicts.join(as_of_scores, ["ipid", "decided_at"], "left").select(
        "verdict_id", "ipid", "malicious", "tag_time", "known_score", "final_score"
    )
