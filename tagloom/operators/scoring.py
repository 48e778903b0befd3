"""Score profiles by summing the scorecard points of an address's distinct tokens.

Weights never multiply the points, but a tag seen with two weights is two tokens and scores twice.
Tags without a rule score 0 and still count towards the size of the profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagloom.functions.addresses import (
    PRIVATE_RANGES,
    AddressRange,
    in_ranges,
    ipv4_to_long,
    is_ipv4_outside,
)
from tagloom.functions.tokens import render_tag_list, token_tag
from tagloom.operators.profiles import PROFILE_KEY, daily_tokens
from tagloom.sources.scorecard import DEFAULT_FAMILIES

HIGH_SCORE = 60


@dataclass(frozen=True)
class Eligibility:
    """Scoring criteria: a minimum token count and a valid address outside the excluded ranges."""

    min_tokens: int = 5
    excluded: tuple[AddressRange, ...] = PRIVATE_RANGES


PUBLIC_PROFILES = Eligibility()


def with_points(tokens: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add each token's ``tag`` and that tag's ``points``.

    No broadcast hint is needed: Spark knows the size of a stored scorecard and broadcasts it if it
    is within the session's threshold.
    """
    rules = scorecard.select(col("tagid").alias("tag"), "points")
    joined = tokens.withColumn("tag", token_tag("token")).join(rules, "tag", "left")
    return joined.withColumn("points", coalesce("points", lit(0)))


def eligible_profiles(
    df: DataFrame,
    n_tokens: Column,
    *aggregates: Column,
    eligibility: Eligibility = PUBLIC_PROFILES,
) -> DataFrame:
    """Aggregate rows by ``ip`` and ``tag_time``, keeping the profiles eligible for scoring.

    The address predicate is a single pattern match that Spark pushes down to the scan, so excluded
    and malformed addresses are never joined, aggregated or shuffled.
    """
    return (
        df.filter(is_ipv4_outside("ip", eligibility.excluded))
        .groupBy(*PROFILE_KEY)
        .agg(
            n_tokens.alias("n_tokens"), ipv4_to_long("ip").alias("ip_long"), *aggregates
        )
        .filter(col("n_tokens") >= eligibility.min_tokens)
    )


def score_profiles(
    tokens: DataFrame, scorecard: DataFrame, eligibility: Eligibility = PUBLIC_PROFILES
) -> DataFrame:
    """Compute scores and the supporting details published with them in a single shuffle.

    Returns ``ip``, ``tag_time``, ``n_tokens``, ``score``, the sorted ``tokens``, their text form
    ``tag_list``, and the sorted map ``tag_points``. Token sets are partially aggregated map-side,
    so a hot address shuffles only the distinct tokens that its output row needs anyway.
    """
    entries = collect_set(struct("token", "points"))
    profiles = eligible_profiles(
        with_points(tokens, scorecard),
        size(entries).cast("long"),
        entries.alias("entries"),
        eligibility=eligibility,
    )
    tag_entries = transform(
        "entries", lambda e: struct(token_tag(e["token"]), e["points"])
    )
    sorted_profiles = profiles.withColumns(
        {"tokens": sort_array("entries.token"), "by_tag": sort_array(tag_entries)}
    )
    # Duplicates are adjacent after sorting; array_distinct would compare all pairs of structs.
    distinct_entries = F.filter(
        "by_tag", lambda e, index: ~e.eqNullSafe(get("by_tag", index - 1))
    )
    zero = lit(0).cast("long")
    return sorted_profiles.select(
        *PROFILE_KEY,
        "n_tokens",
        aggregate("entries.points", zero, lambda total, points: total + points).alias(
            "score"
        ),
        "tokens",
        render_tag_list("tokens").alias("tag_list"),
        map_from_entries(distinct_entries).alias("tag_points"),
    )


def sum_points(
    token_points: DataFrame,
    *aggregates: Column,
    eligibility: Eligibility = PUBLIC_PROFILES,
) -> DataFrame:
    """Sum distinct tokens' ``points`` per eligible profile and compute any extra ``aggregates``.

    Returns ``ip``, ``tag_time``, ``n_tokens``, ``ip_long`` and ``score``. Profiles are never
    collected into arrays, so this scales to addresses with any number of tokens.
    """
    score = F.sum("points").alias("score")
    return eligible_profiles(
        token_points, count("*"), score, *aggregates, eligibility=eligibility
    )


def running_scores(
    token_points: DataFrame, eligibility: Eligibility = PUBLIC_PROFILES
) -> DataFrame:
    """Compute each profile's cumulative ``score`` at every ``loaded_at`` of its distinct tokens.

    Rows from before the profile became eligible are omitted.
    """
    cumulative_window = Window.partitionBy(*PROFILE_KEY).orderBy("loaded_at")
    return (
        token_points.filter(is_ipv4_outside("ip", eligibility.excluded))
        .groupBy(*PROFILE_KEY, "loaded_at")
        .agg(count("*").alias("n_tokens"), F.sum("points").alias("score"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("n_tokens", "score")
            }
        )
        .filter(col("n_tokens") >= eligibility.min_tokens)
    )


def daily_token_points(tags: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return the distinct tokens per address and valid date, with ``tag`` and ``points``."""
    return with_points(daily_tokens(tags).distinct(), scorecard)


def daily_scores(
    tags: DataFrame, scorecard: DataFrame, eligibility: Eligibility = PUBLIC_PROFILES
) -> DataFrame:
    """Score each eligible address on each valid date, with the output schema of ``sum_points``."""
    return sum_points(daily_token_points(tags, scorecard), eligibility=eligibility)


def family_points(
    token_points: DataFrame, families: Sequence[str] = DEFAULT_FAMILIES
) -> DataFrame:
    """Return scores with one points column per tag family, null where the family is absent."""
    family_totals = [
        F.sum(when(col("tag").startswith(f"{family}_"), col("points"))).alias(
            family.lower()
        )
        for family in families
    ]
    return sum_points(token_points, *family_totals).drop("n_tokens", "ip_long")


def scoring_funnel(
    tags: DataFrame, eligibility: Eligibility = PUBLIC_PROFILES
) -> DataFrame:
    """Count each day's addresses that are invalid, excluded, below the token minimum, or scored."""
    profiles = (
        daily_tokens(tags)
        .distinct()
        .groupBy(*PROFILE_KEY)
        .agg(count("*").alias("n_tokens"), ipv4_to_long("ip").alias("ip_long"))
    )
    status = (
        when(col("ip_long").isNull(), "invalid")
        .when(in_ranges(col("ip_long"), eligibility.excluded), "private")
        .when(col("n_tokens") < eligibility.min_tokens, "too_few")
        .otherwise("scored")
    )
    statuses = ("invalid", "private", "too_few", "scored")
    return profiles.groupBy(col("tag_time").alias("dt")).agg(
        count("*").alias("n_ips"),
        *[count_if(status == name).alias(f"n_{name}") for name in statuses],
    )
