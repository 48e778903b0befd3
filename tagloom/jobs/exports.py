"""Jobs that export scores to downstream teams: firewall blocklists and scored sensor notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.functions.strict_json import json_strings
from tagloom.operators.ranges import collapse_to_cidr_blocks, drop_excluded_ranges
from tagloom.operators.score_lookups import with_score_as_of
from tagloom.operators.scoring import HIGH_SCORE, daily_scores
from tagloom.operators.slices import between_days
from tagloom.scratch import materialize
from tagloom.sinks.output_table import OutputTable


def write_blocklist(
    tags: DataFrame,
    scorecard: DataFrame,
    address_ranges: DataFrame,
    output: str,
    first_day: str,
    last_day: str,
    min_score: int = HIGH_SCORE,
) -> DataFrame:
    """Overwrite the blocklist with the high-scoring addresses in a date range.

    Addresses in excluded ranges are dropped, and the rest are written as a minimal set of CIDR
    blocks, one per line. Returns each block with its size and maximum score.
    """
    if min_score < 1:
        raise ValueError("the score threshold must be positive")
    scores = daily_scores(between_days(tags, first_day, last_day), scorecard)
    high_scores = scores.filter(col("score") >= min_score)
    max_scores = high_scores.groupBy("ip_long").agg(F.max("score").alias("max_score"))
    blocks = materialize(
        collapse_to_cidr_blocks(
            drop_excluded_ranges(max_scores, address_ranges), "max_score"
        )
    )
    OutputTable(tags.sparkSession, output, file_format="text").replace(
        blocks.select("network")
    )
    return blocks


def write_scored_notes(
    records: DataFrame, tags: DataFrame, scorecard: DataFrame, output: str
) -> DataFrame:
    """Enrich each queued note with its address's score as of ``seen_on`` and write to ``notes``.

    Records that are not JSON objects are quarantined in ``set_aside``.
    """
    spark = records.sparkSession
    deduplicated = records.select("record_id", "doc").distinct()
    parsed = materialize(
        deduplicated.withColumn("fields", json_strings(col("doc"), "ip", "seen_on"))
    )
    is_valid = col("fields").isNotNull()
    OutputTable(spark, f"{output}/set_aside").replace(
        parsed.filter(~is_valid).drop("fields")
    )
    notes = parsed.filter(is_valid).select("record_id", "fields.*", "doc")
    scored_notes = with_score_as_of(notes, daily_scores(tags, scorecard), "seen_on")
    return OutputTable(spark, f"{output}/notes").replace(scored_notes)
