"""Filters and projections that select a job's input tag rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tagloom.functions.addresses import is_ipv4
from tagloom.functions.days import (
    checked_day,
    validate_period,
    is_valid_day,
    matches_day,
)


def on_day(tags: DataFrame, day: str | date | None = None) -> DataFrame:
    """Return rows whose ``dt`` exactly matches ``day``, which defaults to today."""
    return tags.filter(col("dt") == checked_day(day))


def loosely_on_day(tags: DataFrame, day: str | date | None = None) -> DataFrame:
    """Return rows whose ``dt`` parses to ``day``, ignoring padding and any time component."""
    return tags.filter(matches_day(col("dt"), checked_day(day)))


def between_days(
    tags: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Return rows whose ``dt`` is in the inclusive date range, using string comparison."""
    return tags.filter(col("dt").between(*validate_period(first_day, last_day)))


def on_real_days(tags: DataFrame) -> DataFrame:
    """Return rows whose ``dt`` is a valid date in strict ``yyyy-MM-dd`` format."""
    return tags.filter(is_valid_day(col("dt")))


def count_rows_per_day(tags: DataFrame) -> dict[str, int]:
    """Count rows per valid date in the data. Only one row per date is collected to the driver."""
    return dict(on_real_days(tags).groupBy("dt").count().collect())


def filter_tagged_rows(tags: DataFrame) -> DataFrame:
    """Drop rows with a null ``ipid`` or ``tagid``."""
    return tags.filter(col("ipid").isNotNull() & col("tagid").isNotNull())


def entity_tag_pairs(
    df: DataFrame, entity: str = "ipid", tag: str = "tagid"
) -> DataFrame:
    """Select two columns as ``ipid`` and ``tagid`` strings, dropping nulls but keeping duplicates."""
    return filter_tagged_rows(
        df.select(
            col(entity).cast("string").alias("ipid"),
            col(tag).cast("string").alias("tagid"),
        )
    )


def pairs_for_day(tags: DataFrame, day: str | date | None = None) -> DataFrame:
    """Return one day's address-tag pairs for association rule mining."""
    return entity_tag_pairs(loosely_on_day(tags, day))


def daily_observations(tags: DataFrame) -> DataFrame:
    """Return non-null ``ipid`` and ``tagid`` with the parsed ``day`` for rows with a valid date."""
    day = col("dt").try_cast("date").alias("day")
    return filter_tagged_rows(on_real_days(tags)).select("ipid", "tagid", day)


def require_valid_addresses(tags: DataFrame) -> DataFrame:
    """Validate ``ipid`` lazily: reading a null or malformed value fails the job and reports it."""
    error_message = concat(lit("not an IPv4 address: "), coalesce("ipid", lit("null")))
    validated_ip = when(is_ipv4("ipid"), col("ipid")).otherwise(
        raise_error(error_message)
    )
    return tags.withColumn("ipid", validated_ip)
