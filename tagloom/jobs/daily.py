"""Daily pipeline: scoring, association rule mining and publishing for one date."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tagloom.functions.days import checked_day
from tagloom.functions.documents import BULK_DOC_TYPE, DEFAULT_INDEX, DEFAULT_SCORE_KEY
from tagloom.jobs.association import mine_day
from tagloom.jobs.publishing import publish_scores
from tagloom.jobs.scoring import read_day_scores, score_day
from tagloom.operators.association import DEFAULT_THRESHOLDS, Thresholds
from tagloom.operators.scorecards import scorecard_checksum
from tagloom.operators.scoring import PUBLIC_PROFILES, Eligibility
from tagloom.sinks.index_requests import Destination
from tagloom.sinks.output_table import OutputTable

_log = logging.getLogger(__name__)


def run_day(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    destination: Destination,
    run_date: str | None = None,
    index: str = DEFAULT_INDEX,
    doc_type: str = BULK_DOC_TYPE,
    eligibility: Eligibility = PUBLIC_PROFILES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    score_key: str = DEFAULT_SCORE_KEY,
    start_over: bool = False,
) -> DataFrame:
    """Score, mine rules and publish for one date, skipping stages that a previous run completed.

    A stage is skipped only if the scorecard, settings and destination it used are unchanged.
    Documents are built from the stored scores, so the index stays consistent with them even if rows
    arrive between attempts. Returns each ``output_name`` with the ``n_rows`` written.
    """
    spark = tags.sparkSession
    day = checked_day(run_date)

    def open_table(name: str) -> OutputTable:
        return OutputTable(spark, f"{output}/{name}", "run_date", "json")

    scoring_settings = repr((eligibility, scorecard_checksum(scorecard)))
    if start_over or open_table("scores").notes.get(day) != scoring_settings:
        _log.info("scoring %s", day)
        score_day(
            tags, scorecard, f"{output}/scores", day, eligibility, note=scoring_settings
        )
    if start_over or open_table("rules").notes.get(day) != repr(
        (thresholds, "entities")
    ):
        _log.info("mining the rules of %s", day)
        mine_day(tags, f"{output}/rules", day, thresholds)

    scores, rules, deliveries = map(open_table, ("scores", "rules", "deliveries"))
    delivery_key = repr(
        (scores.edition(day), destination.location, index, doc_type, score_key)
    )
    if deliveries.notes.get(day) != delivery_key:
        _log.info("publishing the scores of %s", day)
        profiles = read_day_scores(scores, day)
        receipts = publish_scores(
            profiles, destination, index, doc_type, score_key=score_key
        )
        deliveries.replace(
            receipts.withColumn("run_date", lit(day)), [day], notes={day: delivery_key}
        )

    count_specs = {
        "scores": (scores, count("*")),
        "rules": (rules, count("*")),
        "documents": (deliveries, coalesce(F.sum("n_documents"), lit(0))),
    }
    counts = [
        table.read([day]).agg(
            lit(name).alias("output_name"), count_expr.alias("n_rows")
        )
        for name, (table, count_expr) in count_specs.items()
    ]
    return reduce(DataFrame.unionByName, counts)
