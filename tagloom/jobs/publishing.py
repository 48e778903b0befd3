"""Jobs that publish to the search index, directly or through bulk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tagloom.functions.days import checked_day, shift_day
from tagloom.functions.documents import (
    BULK_DOC_TYPE,
    DEFAULT_INDEX,
    DEFAULT_SCORE_KEY,
    SINGLE_DOC_TYPE,
    bulk_action_line,
    daily_document_id,
    score_document,
)
from tagloom.operators.index_queue import as_documents, deduplicate_records
from tagloom.operators.profiles import tag_tokens
from tagloom.operators.score_trends import score_changes
from tagloom.operators.scoring import PUBLIC_PROFILES, Eligibility, score_profiles
from tagloom.operators.slices import on_day
from tagloom.scratch import materialize
from tagloom.sinks.bulk_files import (
    as_bulk_files,
    build_bulk_entry,
    bulk_file_table,
    read_bulk_files,
)
from tagloom.sinks.folder_index import FolderIndex
from tagloom.sinks.index_requests import (
    MAX_BULK_DOCUMENTS,
    Destination,
    build_bulk_requests,
    build_single_requests,
)
from tagloom.sinks.search_cluster import HttpSettings, SearchCluster


def open_destination(
    spark: SparkSession,
    location: str,
    max_clients: int | None = None,
    **client_settings,
) -> Destination:
    """Return a ``SearchCluster`` for an HTTP(S) URL, otherwise a file-based ``FolderIndex``.

    ``client_settings`` are fields of ``HttpSettings``, such as timeouts and headers.
    """
    if location.startswith(("http://", "https://")):
        return SearchCluster(HttpSettings(location, **client_settings), max_clients)
    return FolderIndex(spark, location)


def publish_scores(
    profiles: DataFrame,
    destination: Destination,
    index: str = DEFAULT_INDEX,
    doc_type: str = BULK_DOC_TYPE,
    max_documents: int = MAX_BULK_DOCUMENTS,
    score_key: str = DEFAULT_SCORE_KEY,
) -> DataFrame:
    """Publish scored profiles with deterministic IDs for idempotent retries. Returns receipts."""
    documents = _build_score_documents(profiles, score_key)
    return destination.send(
        build_bulk_requests(documents, index, doc_type, max_documents)
    )


def publish_day(
    tags: DataFrame,
    scorecard: DataFrame,
    destination: Destination,
    run_date: str | None = None,
    index: str = DEFAULT_INDEX,
    doc_type: str = BULK_DOC_TYPE,
    max_documents: int = MAX_BULK_DOCUMENTS,
    eligibility: Eligibility = PUBLIC_PROFILES,
    score_key: str = DEFAULT_SCORE_KEY,
) -> DataFrame:
    """Score one day and publish one document per address to the search index."""
    profiles = score_profiles(
        tag_tokens(on_day(tags, run_date)), scorecard, eligibility
    )
    return publish_scores(
        profiles, destination, index, doc_type, max_documents, score_key
    )


def publish_day_one_by_one(
    tags: DataFrame,
    scorecard: DataFrame,
    destination: Destination,
    run_date: str | None = None,
    index: str = DEFAULT_INDEX,
    doc_type: str = SINGLE_DOC_TYPE,
    eligibility: Eligibility = PUBLIC_PROFILES,
    score_key: str = DEFAULT_SCORE_KEY,
) -> DataFrame:
    """Score one day and publish each document in a separate request.

    No ID is sent, so a rerun or task retry creates duplicate documents.
    """
    profiles = score_profiles(
        tag_tokens(on_day(tags, run_date)), scorecard, eligibility
    )
    return destination.send(
        build_single_requests(
            _build_score_documents(profiles, score_key), index, doc_type
        )
    )


def _build_score_documents(profiles: DataFrame, score_key: str) -> DataFrame:
    return profiles.select(
        col("ip").alias("label"),
        daily_document_id().alias("doc_id"),
        score_document(score_key).alias("doc"),
    )


def load_index(
    records: DataFrame,
    destination: Destination,
    index: str = DEFAULT_INDEX,
    doc_type: str = BULK_DOC_TYPE,
    max_documents: int = MAX_BULK_DOCUMENTS,
) -> DataFrame:
    """Bulk index the latest queued document for each ID, plus all documents without an ID."""
    documents = as_documents(deduplicate_records(records))
    return destination.send(
        build_bulk_requests(documents, index, doc_type, max_documents)
    )


def index_one_by_one(
    records: DataFrame,
    destination: Destination,
    index: str = DEFAULT_INDEX,
    doc_type: str = SINGLE_DOC_TYPE,
) -> DataFrame:
    """Index each queued document in a separate request, using server-generated IDs."""
    return destination.send(
        build_single_requests(as_documents(records), index, doc_type)
    )


def write_bulk_actions(
    records: DataFrame, output: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Write every queued document to bulk files that can be loaded later."""
    entry = build_bulk_entry(index, col("doc_id"), col("doc")).alias("entry")
    table = bulk_file_table(records.sparkSession, output)
    table.replace(as_bulk_files(as_documents(records).select(entry)))
    return read_bulk_files(table)


def write_index_delta(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    run_date: str | None = None,
    index: str = DEFAULT_INDEX,
    score_key: str = DEFAULT_SCORE_KEY,
) -> DataFrame:
    """Write bulk files with the minimal changes to update a score index from the previous day."""
    day = checked_day(run_date)
    profiles = score_profiles(tag_tokens(tags), scorecard)
    changes = materialize(score_changes(profiles, shift_day(day, -1), day))
    # Creates and updates both write the full document, which is idempotent and removes stale tags.
    upsert_entry = build_bulk_entry(index, col("ip"), score_document(score_key))
    delete_entry = bulk_action_line(index, col("ip"), "delete")
    entry = when(col("action") == "delete", delete_entry).otherwise(upsert_entry)
    table = bulk_file_table(tags.sparkSession, output, "run_date")
    payloads = as_bulk_files(changes.select(entry.alias("entry")))
    table.replace(payloads.withColumn("run_date", lit(day)), [day])
    new_score = col("score").alias("new_score")
    return changes.select("ip", "action", "old_score", new_score, "tag_list")
