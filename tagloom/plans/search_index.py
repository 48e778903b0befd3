"""Search index loading and validation. Uses a folder-backed index unless a URL is given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tagloom.files import Folder
from tagloom.functions.documents import DEFAULT_INDEX
from tagloom.jobs import publishing
from tagloom.jobs.upkeep import validate_records
from tagloom.operators.index_queue import count_field_types
from tagloom.plans import REPORT_DAY
from tagloom.scratch import scratch_path, get_shared_folder
from tagloom.sinks.folder_index import FolderIndex
from tagloom.sinks.search_cluster import SearchCluster
from tagloom.sources.tables import InputTables

SEARCH_URL_SETTING = "spark.tagloom.search.url"


def publish_ip_scores(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    index: str = DEFAULT_INDEX,
    output: str | None = None,
) -> DataFrame:
    """Publish a day's score documents idempotently by id and return the index contents."""
    tables = InputTables(spark, data_dir)
    folder_index = _folder_index(spark, output)
    publishing.publish_day(tables.tags(), tables.scorecard(), folder_index, day, index)
    return folder_index.contents().select("doc_id", "action", "doc")


def publish_scores_one_by_one(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    index: str = DEFAULT_INDEX,
    output: str | None = None,
) -> DataFrame:
    """Publish a day's score documents without ids, one per request, and return them."""
    tables = InputTables(spark, data_dir)
    folder_index = _folder_index(spark, output)
    publishing.publish_day_one_by_one(
        tables.tags(), tables.scorecard(), folder_index, day, index
    )
    return folder_index.items().select(
        col("label").alias("ip"), "index_name", "doc_type", "doc"
    )


def bulk_index_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk load the document queue and return each indexed document with its source record id."""
    folder_index = _folder_index(spark, output)
    publishing.load_index(InputTables(spark, data_dir).index_records(), folder_index)
    return folder_index.contents().select(_record_id(), "doc_id", "doc")


def index_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index queued documents without ids, one per request, and return those delivered."""
    folder_index = _folder_index(spark, output)
    publishing.index_one_by_one(
        InputTables(spark, data_dir).index_records(), folder_index
    )
    return folder_index.items().select(_record_id(), "index_name", "doc_type", "doc")


def search_cluster_delivery(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Send valid queued documents to a live cluster over HTTP and return delivery counts.

    The cluster URL comes from ``url`` or the session's ``spark.tagloom.search.url``. If neither is
    set, this is a ``dry_run``: the same requests are written to a folder instead of being sent.
    Invalid records are counted in ``n_refused`` and quarantined in the table at ``refused_in``.
    """
    output = (
        output
        or Folder(spark, get_shared_folder(spark)).new_subfolder("delivery-").path
    )
    location = url or spark.conf.get(SEARCH_URL_SETTING, None) or f"{output}/requests"
    destination = publishing.open_destination(spark, location)
    validated_records = validate_records(
        InputTables(spark, data_dir).index_records(), output
    )
    is_valid = col("status") == "ok"
    return publishing.load_index(
        validated_records.filter(is_valid).drop("status"), destination
    ).agg(
        count("*").alias("n_requests"),
        coalesce(F.sum("n_documents"), lit(0)).alias("n_documents"),
        lit(validated_records.filter(~is_valid).count())
        .cast("long")
        .alias("n_refused"),
        lit(f"{output}/quarantine").alias("refused_in"),
        lit(not isinstance(destination, SearchCluster)).alias("dry_run"),
    )


def bulk_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the document queue as bulk API files for later loading and read them back."""
    output = output or scratch_path(spark, "bulk")
    return publishing.write_bulk_actions(
        InputTables(spark, data_dir).index_records(), output
    )


def index_delta_actions(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Compute the minimal changes to sync a current-score index from the prior day to ``day``."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "delta")
    return publishing.write_index_delta(tables.tags(), tables.scorecard(), output, day)


def index_record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine queued documents that the index would reject, to prevent load failures."""
    output = output or scratch_path(spark, "checked-records")
    validated_records = validate_records(
        InputTables(spark, data_dir).index_records(), output
    )
    doc_bytes = octet_length("doc").cast("long").alias("doc_bytes")
    return validated_records.select("record_id", "status", doc_bytes)


def index_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that the queue would add to the index mapping and flag type conflicts."""
    return count_field_types(InputTables(spark, data_dir).index_records())


def _folder_index(spark: SparkSession, output: str | None) -> FolderIndex:
    return FolderIndex(spark, output or scratch_path(spark, "index"))


def _record_id() -> Column:
    return col("label").cast("long").alias("record_id")
