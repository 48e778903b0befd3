"""Date helpers. The tag table stores dates as ``yyyy-MM-dd`` strings that may be malformed."""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit

_ISO_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def checked_day(day: str | date | None = None) -> str:
    """Return ``day`` (default: today) as ``yyyy-MM-dd``, raising ``ValueError`` if invalid."""
    day_str = str(date.today() if day is None else day)
    error_message = f"{day_str!r} is not a real yyyy-MM-dd date"
    if not re.fullmatch(_ISO_DAY, day_str):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(day_str).isoformat()
    except ValueError:
        raise ValueError(error_message) from None


def validate_period(first_day: str | date, last_day: str | date) -> tuple[str, str]:
    """Check that both dates are valid and in order, and return them as strings."""
    first = checked_day(first_day)
    last = checked_day(last_day)
    if first > last:
        raise ValueError(f"the first day {first} is after the last day {last}")
    return first, last


def shift_day(day: str | date, days: int) -> str:
    """Return the date ``days`` calendar days after ``day``."""
    return (date.fromisoformat(checked_day(day)) + timedelta(days)).isoformat()


def is_valid_day(day_col: Column) -> Column:
    """Check that a string is a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return day_col.rlike(rf"\A{_ISO_DAY}\z") & day_col.try_cast("date").isNotNull()


def matches_day(day_col: Column, day: str | date) -> Column:
    """Match a string to ``day``, allowing surrounding spaces, unpadded numbers and a time suffix.

    The regex implies the prefix checks. They are included for predicate pushdown: Parquet can skip
    row groups on a prefix but not on a regex.
    """
    year, month, day_of_month = checked_day(day).split("-")
    variants = sorted(
        f"{year}-{month_str}-{day_str}"
        for month_str in {month, month.lstrip("0")}
        for day_str in {day_of_month, day_of_month.lstrip("0")}
    )
    has_prefix = reduce(
        or_, (day_col.startswith(prefix) for prefix in [*variants, " "])
    )
    return has_prefix & day_col.rlike(rf"\A *(?:{'|'.join(variants)})(?:[ T]|\z)")


def time_bucket_start(timestamp: Column, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to the start of its ``minutes``-long time bucket.

    ``date_trunc`` would convert through the session time zone and shift times at DST transitions.
    """
    origin = lit("0001-01-01").cast("timestamp_ntz")
    seconds = (timestamp - origin).cast("long")
    return origin + (seconds - seconds % (60 * minutes)).cast("interval second")


def format_day(timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as a ``yyyy-MM-dd`` string."""
    return timestamp.cast("date").cast("string")
