"""Backfill a date-partitioned table in batches to limit the work lost on a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagloom.functions.days import checked_day
from tagloom.operators.slices import count_rows_per_day
from tagloom.sinks.output_table import OutputTable

ROWS_PER_STEP = 500_000_000

_log = logging.getLogger(__name__)


def backfill(
    table: OutputTable,
    tags: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    redo: Iterable[str] = (),
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Transform and write each day that is missing or in ``redo``, then return the full table.

    Days are batched up to ``rows_per_step`` rows. A day above that limit gets its own batch.
    """
    redo = set(map(checked_day, redo))
    row_counts = count_rows_per_day(
        tags.filter(~col("dt").isin(set(table.partitions()) - redo))
    )
    pending_days = sorted(redo | row_counts.keys())
    for days in _steps(
        {day: row_counts.get(day, 0) for day in pending_days}, rows_per_step
    ):
        _log.info("computing %s to %s", days[0], days[-1])
        table.replace(transform(tags.filter(col("dt").isin(days))), days)
    if not table.version:
        table.replace(transform(tags.limit(0)))
    return table.read()


def _steps(row_counts: dict[str, int], rows_per_step: int) -> Iterator[list[str]]:
    days, batch_size = [], 0
    for day, row_count in row_counts.items():
        if days and batch_size + row_count > rows_per_step:
            yield days
            days, batch_size = [], 0
        days.append(day)
        batch_size += row_count
    if days:
        yield days
