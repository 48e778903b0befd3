"""Build per-address tag profiles as token rows, token sets or parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tagloom.functions.tokens import encode_token, token_tag, token_weight
from tagloom.operators.slices import on_real_days, filter_tagged_rows

PROFILE_KEY = ["ip", "tag_time"]


def tag_tokens(
    tags: DataFrame, *extra_cols: Column | str, pooled_as: str | None = None
) -> DataFrame:
    """Return ``ip``, ``tag_time`` and ``token`` for each row that has an address and a tag.

    Profiles are daily unless ``pooled_as`` sets a constant ``tag_time`` for all rows.
    """
    return filter_tagged_rows(tags).select(
        col("ipid").alias("ip"),
        (col("dt") if pooled_as is None else lit(pooled_as)).alias("tag_time"),
        encode_token("tagid", "tagweight").alias("token"),
        *extra_cols,
    )


def daily_tokens(tags: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the tokens of all rows with a valid date."""
    return tag_tokens(on_real_days(tags), *extra_cols)


def earliest_arrivals(tokens: DataFrame) -> DataFrame:
    """Deduplicate each profile's tokens, keeping the earliest ``loaded_at``."""
    return tokens.groupBy(*PROFILE_KEY, "token").agg(
        F.min("loaded_at").alias("loaded_at")
    )


def tag_profiles(tags: DataFrame) -> DataFrame:
    """Aggregate all input rows into a sorted set of ``tokens`` and ``n_tokens`` per ``ipid``.

    Sets are partially aggregated map-side, so a hot address shuffles only its distinct tokens.
    """
    tokens = collect_set(encode_token("tagid", "tagweight"))
    return (
        filter_tagged_rows(tags)
        .groupBy("ipid")
        .agg(
            sort_array(tokens).alias("tokens"),
            size(tokens).cast("long").alias("n_tokens"),
        )
    )


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode stored profiles into token rows of ``ip``, ``token``, ``tag`` and ``tagweight``."""
    return decode_tokens(
        profiles.select(col("ipid").alias("ip"), explode("tokens").alias("token"))
    )


def decode_tokens(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``tag`` and ``tagweight``."""
    return tokens.withColumns(
        {"tag": token_tag("token"), "tagweight": token_weight("token")}
    )


def tag_weight_runs(tags: DataFrame) -> DataFrame:
    """Run-length encode each ``ip``'s rows as sorted ``runs`` of ``(tagid, tagweight, n)``.

    Unlike the expanded arrays, the result does not grow with a hot address's duplicate rows.
    """
    counts = (
        filter_tagged_rows(tags)
        .groupBy("ipid", "tagid", "tagweight")
        .agg(count("*").alias("n"))
    )
    return counts.groupBy(col("ipid").alias("ip")).agg(
        sort_array(collect_list(struct("tagid", "tagweight", "n"))).alias("runs")
    )


def tag_weight_lists(tags: DataFrame) -> DataFrame:
    """Build sorted parallel arrays ``tagids`` and ``tagweights`` per ``ip``, one entry per row.

    Duplicates are shuffled as counts and expanded only in the final arrays. Sorting whole structs
    keeps the arrays aligned when a weight is null.
    """

    def expand_runs(field: str) -> Column:
        return flatten(
            transform(
                "runs", lambda run: array_repeat(run[field], run["n"].cast("int"))
            )
        )

    return tag_weight_runs(tags).select(
        "ip",
        expand_runs("tagid").alias("tagids"),
        expand_runs("tagweight").alias("tagweights"),
    )
