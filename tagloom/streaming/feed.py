"""Streaming jobs on the tag feed: deduplication, hourly counts and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tagloom.algorithms.load import split_skewed_keys
from tagloom.functions.days import format_day, is_valid_day, time_bucket_start
from tagloom.jobs.ledger import IncrementalAggregate
from tagloom.operators.slices import (
    on_real_days,
    count_rows_per_day,
    filter_tagged_rows,
)
from tagloom.scratch import broadcast_if_small, materialize
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.streaming.job import StreamJob


class TagDeduplicator(StreamJob):
    """Deduplicate tag rows and append the new ones to a day-partitioned table.

    The output table doubles as state: each batch is compared only with the partitions for its days.
    """

    schema = schemas.TAGS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = OutputTable(spark, f"{output}/tags", "dt")

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_tagged_rows(on_real_days(df))

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        new_df = batch_df.distinct()
        if self.table.version:
            new_df = materialize(new_df)
            join_keys = ["ipid", "dt"]
            keys_df = broadcast_if_small(new_df.select(*join_keys).distinct())
            existing_df = self.table.read(count_rows_per_day(new_df)).join(
                keys_df, join_keys, "left_semi"
            )
            new_df = new_df.subtract(existing_df.select(*new_df.columns))
        self.table.append(new_df, batch_id=batch_id)


class HourlyTagCounts(StreamJob):
    """Count rows, exact distinct addresses and late rows per tag and ingestion hour."""

    schema = schemas.TAG_FEED
    _WINDOW = ("load_day", "window_start", "tagid")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        n_rows = F.sum("n_rows").alias("n_rows")
        n_late = F.sum("n_late").alias("n_late")
        n_ips = count("ipid").alias("n_ips")
        self._ledger = IncrementalAggregate(
            spark,
            output,
            day_column="load_day",
            key=self._WINDOW,
            combine=lambda facts: facts.groupBy(*self._WINDOW, "ipid").agg(
                n_rows, n_late
            ),
            derive=lambda facts: facts.groupBy(*self._WINDOW).agg(
                n_rows, n_ips, n_late
            ),
        )
        self.table = self._ledger.results

    def prepare(self, df: DataFrame) -> DataFrame:
        loaded_at, dt = col("loaded_at"), col("dt")
        is_late = is_valid_day(dt) & (dt.try_cast("date") < loaded_at.cast("date"))
        return df.filter(col("tagid").isNotNull()).select(
            format_day(loaded_at).alias("load_day"),
            time_bucket_start(loaded_at, 60).alias("window_start"),
            "tagid",
            "ipid",
            lit(1).alias("n_rows"),
            when(is_late, 1).otherwise(0).alias("n_late"),
        )

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self._ledger.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("load_day")


class AddressSessions(StreamJob):
    """Sessionize rows by address, ending a session after more than ``gap_minutes`` of inactivity.

    The state table has one row per session and tag, partitioned by session end day. A batch can
    only extend or merge sessions that end at most ``gap_minutes`` before its earliest row, or
    later, so older partitions are never read.
    """

    schema = schemas.TAG_FEED

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30):
        super().__init__(spark, output)
        self.table = OutputTable(spark, f"{output}/sessions", "end_day")
        self._session_tags = OutputTable(spark, f"{output}/session_tags", "end_day")
        self._gap_minutes = gap_minutes

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(col("ipid").isNotNull()).select(
            "ipid",
            col("loaded_at").alias("first_at"),
            col("loaded_at").alias("last_at"),
            "tagid",
            lit(1).alias("n_rows"),
        )

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        state = self._session_tags
        earliest_end = F.min("first_at") - lit(timedelta(minutes=self._gap_minutes))
        first_day = batch_df.agg(format_day(earliest_end)).first()[0]
        overlaps_state = bool(_list_partitions_since(state, first_day))
        keys_df = (
            broadcast_if_small(batch_df.select("ipid").distinct())
            if overlaps_state
            else None
        )

        if not state.has_batch(batch_id):
            spans = batch_df
            if overlaps_state:
                spans = spans.unionByName(
                    self._state_of(keys_df, first_day).drop("end_day")
                )
            merged = _sessionize_spans(spans, self._gap_minutes)
            state.upsert(
                merged,
                keys_df,
                _list_partitions_since(state, first_day),
                batch_id=batch_id,
            )

        sessions = (
            self._state_of(keys_df, first_day)
            .groupBy("ipid", "first_at", "last_at", "end_day")
            .agg(F.sum("n_rows").alias("n_rows"), count("tagid").alias("n_tags"))
        )
        self.table.upsert(
            sessions, keys_df, _list_partitions_since(self.table, first_day)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("end_day")

    def _state_of(
        self, addresses: DataFrame | None, first_day: str | None
    ) -> DataFrame:
        """Read state for sessions ending on or after ``first_day``, optionally by address."""
        state_df = self._session_tags.read(
            _list_partitions_since(self._session_tags, first_day)
        )
        return (
            state_df
            if addresses is None
            else state_df.join(addresses, "ipid", "left_semi")
        )


def _list_partitions_since(table: OutputTable, first_day: str | None) -> list[str]:
    """List partitions on or after ``first_day``, or none if it is None (an empty batch)."""
    return [day for day in table.partitions() if first_day and day >= first_day]


def _sessionize_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Assign session bounds to each span and sum the row counts per address, session and tag.

    This takes a single shuffle, except for skewed addresses with too many spans for one task.
    """

    def sum_counts(sessionized_df: DataFrame) -> DataFrame:
        session_tags = sessionized_df.groupBy("ipid", "first_at", "last_at", "tagid")
        return session_tags.agg(F.sum("n_rows").alias("n_rows"))

    regular_df, skewed_df = split_skewed_keys(
        spans.filter(col("first_at").isNotNull()), "ipid"
    )
    merged = sum_counts(_assign_session_bounds(regular_df, gap_minutes))
    if skewed_df is not None:
        merged = merged.unionByName(
            sum_counts(_assign_session_bounds_by_slot(skewed_df, gap_minutes))
        )
    return merged.withColumn("end_day", format_day(col("last_at")))


def _assign_session_bounds(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Set each span's ``first_at`` and ``last_at`` to the bounds of its session."""
    window = Window.partitionBy("ipid").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("first_at") <= previous_end + lit(timedelta(minutes=gap_minutes))
    return (
        spans.withColumn("opens_at", when(within_gap, None).otherwise(col("first_at")))
        .withColumn("first_at", F.max("opens_at").over(window))
        .withColumn(
            "last_at", F.max("last_at").over(Window.partitionBy("ipid", "first_at"))
        )
        .drop("opens_at")
    )


def _assign_session_bounds_by_slot(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Like ``_assign_session_bounds``, but without shuffling all of an address's spans to one task.

    Spans that start in the same ``gap_minutes`` time slot always share a session. The window thus
    processes one row per slot, a few dozen a day, even for a continuously active address.
    """
    slotted = spans.withColumn("slot", time_bucket_start(col("first_at"), gap_minutes))
    slots = slotted.groupBy("ipid", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_bounds = broadcast_if_small(_assign_session_bounds(slots, gap_minutes))
    return slotted.drop("first_at", "last_at").join(session_bounds, ["ipid", "slot"])
