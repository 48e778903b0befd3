"""Streaming jobs that score tag rows: running totals, alerts, and final daily documents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from tagloom.functions.documents import (
    DEFAULT_INDEX,
    DEFAULT_SCORE_KEY,
    daily_document_id,
    score_document,
)
from tagloom.jobs.ledger import IncrementalAggregate
from tagloom.jobs.scoring import open_score_aggregate
from tagloom.operators.profiles import (
    PROFILE_KEY,
    daily_tokens,
    earliest_arrivals,
    tag_tokens,
)
from tagloom.operators.scoring import (
    HIGH_SCORE,
    score_profiles,
    running_scores,
    with_points,
)
from tagloom.operators.slices import on_real_days
from tagloom.sinks.bulk_files import as_bulk_files, build_bulk_entry, bulk_file_table
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.streaming.job import FILES_PER_BATCH, StreamJob


class IncrementalScores(StreamJob):
    """Incrementally update each address's daily score, with no cutoff for late data."""

    schema = schemas.TAGS

    def __init__(self, spark: SparkSession, output: str, scorecard: DataFrame):
        super().__init__(spark, output)
        self._ledger = open_score_aggregate(spark, scorecard, output)
        self.table = self._ledger.results

    def prepare(self, df: DataFrame) -> DataFrame:
        return daily_tokens(df)

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self._ledger.merge(batch_df, batch_id)


class ScoreAlerts(StreamJob):
    """Maintain one alert per address and day, timestamped when the score first hit ``alert_level``.

    The state stores each token's earliest arrival time, so out-of-order rows correct the alert.
    """

    schema = schemas.TAG_FEED

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scorecard: DataFrame,
        alert_level: int = HIGH_SCORE,
    ):
        super().__init__(spark, output)
        self._ledger = IncrementalAggregate(
            spark,
            output,
            day_column="tag_time",
            key=PROFILE_KEY,
            combine=earliest_arrivals,
            derive=lambda tokens: _get_first_alerts(
                with_points(tokens, scorecard), alert_level
            ),
        )
        self.table = self._ledger.results

    def prepare(self, df: DataFrame) -> DataFrame:
        return daily_tokens(df, "loaded_at")

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self._ledger.merge(batch_df, batch_id)


class ClosedDayPublisher(StreamJob):
    """Publish each day's scores as bulk files once its grace period is over.

    Lateness is determined by each row's own ``loaded_at``; late rows are written to ``late``. A day
    closes when the high-water mark (the maximum ``loaded_at`` seen) passes its deadline. If an
    on-time row is read after that, the day's files are overwritten, keeping one document per id.
    """

    schema = schemas.TAG_FEED

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scorecard: DataFrame,
        index: str = DEFAULT_INDEX,
        grace_hours: int = 24,
        score_key: str = DEFAULT_SCORE_KEY,
    ):
        super().__init__(spark, output)
        self.table = OutputTable(spark, f"{output}/scores", "tag_time")
        self.late = OutputTable(spark, f"{output}/late", "dt")
        self.bulk_files = bulk_file_table(spark, f"{output}/bulk", "tag_time")
        self._tokens = OutputTable(spark, f"{output}/tokens", "tag_time")
        self._scorecard = scorecard
        self._entry = build_bulk_entry(
            index, col("doc_id"), score_document(score_key)
        ).alias("entry")
        self._open_for = timedelta(days=1, hours=grace_hours)

    def prepare(self, df: DataFrame) -> DataFrame:
        return on_real_days(df)

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        is_on_time = col("loaded_at") < col("dt").cast("timestamp_ntz") + lit(
            self._open_for
        )
        high_water_mark = max(
            self._clock(), batch_df.agg(F.max("loaded_at")).first()[0] or datetime.min
        )
        self.late.append(batch_df.filter(~is_on_time), batch_id=batch_id)
        # Deduplication is deferred until the day is scored, so ingesting a batch needs no shuffle.
        tokens = tag_tokens(batch_df.filter(is_on_time))
        self._tokens.append(
            tokens, batch_id=batch_id, notes={"clock": high_water_mark.isoformat()}
        )
        partition_ages = {
            day: high_water_mark - datetime.fromisoformat(day)
            for day in self._tokens.partitions()
        }
        self._publish(
            [day for day, age in partition_ages.items() if age >= self._open_for]
        )

    def run_to_end(
        self, source: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the remaining files and close all days."""
        self.catch_up(source, files_per_batch)
        self._publish(self._tokens.partitions())
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().drop("tag_points")

    def _clock(self) -> datetime:
        return datetime.fromisoformat(
            self._tokens.notes.get("clock", datetime.min.isoformat())
        )

    def _publish(self, closed_days: list[str]) -> None:
        """Publish closed days whose token partitions changed since their files were written."""
        partition_versions = {day: self._tokens.edition(day) for day in closed_days}
        stale_days = [
            day
            for day in closed_days
            if self.bulk_files.notes.get(day) != partition_versions[day]
        ]
        if not stale_days and self.bulk_files.version:
            return
        profiles = score_profiles(
            self._tokens.read(stale_days), self._scorecard
        ).select(
            daily_document_id().alias("doc_id"),
            *PROFILE_KEY,
            "score",
            "tag_list",
            "tag_points",
        )
        entries = self.table.replace(profiles, stale_days).select(
            self._entry, "tag_time"
        )
        self.bulk_files.replace(
            as_bulk_files(entries), stale_days, notes=partition_versions
        )


def _get_first_alerts(token_points: DataFrame, alert_level: int) -> DataFrame:
    alerting_scores = running_scores(token_points).filter(col("score") >= alert_level)
    return alerting_scores.groupBy(*PROFILE_KEY).agg(
        F.min("loaded_at").alias("alert_at"),
        min_by("score", "loaded_at").alias("score_at_alert"),
    )
