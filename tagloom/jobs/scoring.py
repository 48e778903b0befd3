"""Jobs that write scores for a single day, a date range, a backfill or an incremental load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    regexp_extract,
    when,
)

from tagloom.functions.days import checked_day, validate_period
from tagloom.functions.documents import DEFAULT_SCORE_KEY, score_document
from tagloom.jobs.backfill import ROWS_PER_STEP, backfill
from tagloom.jobs.ledger import IncrementalAggregate
from tagloom.operators.profiles import PROFILE_KEY, daily_tokens, tag_tokens
from tagloom.operators.scoring import (
    PUBLIC_PROFILES,
    Eligibility,
    daily_scores,
    score_profiles,
    sum_points,
    with_points,
)
from tagloom.operators.slices import between_days, on_day, require_valid_addresses
from tagloom.scratch import materialize
from tagloom.sinks.keyed_table import BUCKET_COLUMN, HashPartitionedTable
from tagloom.sinks.output_table import OutputTable


def score_day(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    run_date: str | None = None,
    eligibility: Eligibility = PUBLIC_PROFILES,
    fail_on_invalid: bool = False,
    note: str = "",
) -> DataFrame:
    """Score one day's addresses and write them as JSON Lines, overwriting that day's partition.

    ``note`` is committed atomically with the partition so that callers can identify the run.
    """
    day = checked_day(run_date)
    day_tags = on_day(tags, day)
    if fail_on_invalid:
        day_tags = require_valid_addresses(day_tags)
    # Write points as an array instead of an object so readers get the same schema for any tags.
    points = map_entries("tag_points").cast("array<struct<tag:string,points:int>>")
    scores = score_profiles(tag_tokens(day_tags), scorecard, eligibility).select(
        "ip", "score", "tag_time", "tag_list", points.alias("tag_points")
    )
    table = OutputTable(tags.sparkSession, output, "run_date", "json")
    table.replace(scores.withColumn("run_date", lit(day)), [day], notes={day: note})
    return read_day_scores(table, day)


def read_day_scores(table: OutputTable, day: str) -> DataFrame:
    """Read ``score_day`` output: ip, score, tag_time, tag_list and the ``tag_points`` map."""
    scores = table.read([day]).drop("run_date")
    return scores.withColumn("tag_points", map_from_entries("tag_points"))


def score_period(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    first_day: str,
    last_day: str,
    eligibility: Eligibility = PUBLIC_PROFILES,
) -> DataFrame:
    """Score each address on all its tokens in a date range and write the scores as JSON Lines.

    Each period is written to its own partition, such as ``period=2020-06-01_2020-06-07``.
    """
    period = validate_period(first_day, last_day)
    tokens = tag_tokens(between_days(tags, *period), pooled_as="/".join(period))
    profiles = score_profiles(tokens, scorecard, eligibility)
    partition = "_".join(period)
    scores = profiles.select(
        "ip", "n_tokens", "score", "tag_list", lit(partition).alias("period")
    )
    table = OutputTable(tags.sparkSession, output, "period", "json")
    return table.replace(scores, [partition]).drop("period")


def write_score_documents(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    run_date: str | None = None,
    score_key: str = DEFAULT_SCORE_KEY,
    eligibility: Eligibility = PUBLIC_PROFILES,
) -> DataFrame:
    """Write one line of flat JSON per scored address, overwriting that day's partition."""
    day = checked_day(run_date)
    profiles = score_profiles(tag_tokens(on_day(tags, day)), scorecard, eligibility)
    document = score_document(score_key).alias("doc")
    documents = profiles.select(document, lit(day).alias("run_date"))
    lines = OutputTable(tags.sparkSession, output, "run_date", "text").replace(
        documents, [day]
    )
    # A regex is safe here: the address is always the first value and never contains a quote.
    return lines.select(
        regexp_extract("doc", r'\A\{"ip":"([^"]*)"', 1).alias("ip"), "doc"
    )


def backfill_scores(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    redo: Sequence[str] = (),
    rows_per_step: int = ROWS_PER_STEP,
    eligibility: Eligibility = PUBLIC_PROFILES,
) -> DataFrame:
    """Backfill the score table's missing date partitions and recompute those in ``redo``."""

    def compute_scores(batch: DataFrame) -> DataFrame:
        profiles = score_profiles(tag_tokens(batch), scorecard, eligibility)
        return profiles.select(*PROFILE_KEY, "score", "tag_list")

    table = OutputTable(tags.sparkSession, output, "tag_time")
    return backfill(table, tags, compute_scores, redo, rows_per_step)


def open_score_aggregate(
    spark: SparkSession, scorecard: DataFrame, output: str
) -> IncrementalAggregate:
    """Open the aggregate of distinct tokens, ``score`` and ``n_tokens`` per address and day."""

    def compute_scores(tokens: DataFrame) -> DataFrame:
        return sum_points(with_points(tokens, scorecard)).select(
            *PROFILE_KEY, "score", "n_tokens"
        )

    return IncrementalAggregate(
        spark,
        output,
        day_column="tag_time",
        key=PROFILE_KEY,
        combine=lambda tokens: tokens.distinct(),
        derive=compute_scores,
    )


def merge_tag_load(tags: DataFrame, scorecard: DataFrame, output: str) -> DataFrame:
    """Merge new or late-arriving tag rows into the daily scores, rescoring only affected profiles.

    Returns the merged table with each row's ``old_score`` and its ``outcome``: inserted, updated
    (its token set grew) or unchanged.
    """
    aggregate = open_score_aggregate(tags.sparkSession, scorecard, output)
    before = aggregate.results.read() if aggregate.results.version else None
    aggregate.merge(daily_tokens(tags))
    after = aggregate.results.read()
    old_scores = (after.limit(0) if before is None else before).toDF(
        *PROFILE_KEY, "old_score", "n_old"
    )
    outcome = (
        when(col("n_old").isNull(), "inserted")
        .when(col("n_tokens") > col("n_old"), "updated")
        .otherwise("unchanged")
    )
    return after.join(old_scores, PROFILE_KEY, "left").select(
        *PROFILE_KEY, "old_score", "score", outcome.alias("outcome")
    )


def merge_latest_scores(
    tags: DataFrame, scorecard: DataFrame, output: str
) -> DataFrame:
    """Score a batch's profiles and upsert them into ``current``, which has one row per address.

    Days may arrive out of order or more than once. New days are merged incrementally. If any day
    was already merged, the batch's addresses are recomputed from the score history in ``daily``.
    """
    daily_table = OutputTable(tags.sparkSession, f"{output}/daily", "tag_time")
    current_table = HashPartitionedTable(tags.sparkSession, f"{output}/current", "ip")
    scores = materialize(daily_scores(tags, scorecard).select(*PROFILE_KEY, "score"))
    days = [row.tag_time for row in scores.select("tag_time").distinct().collect()]
    daily_table.upsert(scores, scores.select(*PROFILE_KEY), days)

    merge_markers = dict.fromkeys(days, "merged")
    if current_table.notes.keys().isdisjoint(days):
        current_table.merge(
            _summarize_scores(scores), _merge_summaries, notes=merge_markers
        )
    else:
        history = daily_table.read([*current_table.notes, *days]).join(
            scores, "ip", "left_semi"
        )
        current_table.merge(_summarize_scores(history), notes=merge_markers)
    return current_table.read().drop(BUCKET_COLUMN)


def _summarize_scores(scores: DataFrame) -> DataFrame:
    daily_summaries = scores.select(
        "ip", "tag_time", "tag_time", lit(1), "score", "score"
    )
    column_names = (
        "ip",
        "first_day",
        "last_day",
        "days_scored",
        "last_score",
        "max_score",
    )
    return _merge_summaries(daily_summaries.toDF(*column_names))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("ip").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days_scored").alias("days_scored"),
        max_by("last_score", "last_day").alias("last_score"),
        F.max("max_score").alias("max_score"),
    )
