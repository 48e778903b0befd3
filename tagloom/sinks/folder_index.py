"""File-backed substitute for the search service, for dry runs, audits and file-based delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    assert_true,
    col,
    concat_ws,
    get,
    get_json_object,
    inline,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tagloom.functions.strict_json import index_status
from tagloom.scratch import materialize
from tagloom.sinks.bulk_files import parse_bulk_items
from tagloom.sinks.index_requests import BULK_ENDPOINT, DeliveryError
from tagloom.sinks.output_table import OutputTable

# Default maximum request size accepted by search services.
MAX_REQUEST_BYTES = 100 * 1024 * 1024


class FolderIndex:
    """Index sink that logs requests as JSON lines and reconstructs the index state from the log.

    Each delivery is atomic. It fails on a request larger than ``max_request_bytes`` and, if
    ``strict``, on any document or ID that a real index would reject.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        strict: bool = False,
        max_request_bytes: int = MAX_REQUEST_BYTES,
    ):
        self.location = path
        self._log = OutputTable(spark, path, file_format="json")
        self._strict = strict
        self._max_request_bytes = max_request_bytes

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Append the requests to the log and return ``path`` and ``n_documents`` per stored row."""
        within_limit = octet_length("body") <= self._max_request_bytes
        error_message = concat_ws(
            " ", lit("rejected as too large: the request for"), "labels"
        )
        requests_df = requests_df.filter(
            assert_true(within_limit, error_message).isNull()
        )
        if self._strict:
            requests_df = materialize(requests_df)
            _validate_request_items(requests_df)
        stored = self._log.append(
            requests_df.withColumn("delivery", lit(self._log.version + 1))
        )
        return stored.rows.select(
            "path", size("labels").cast("long").alias("n_documents")
        )

    def requests(self) -> DataFrame:
        """Return every logged request with its ``delivery`` sequence number."""
        return self._log.read()

    def items(self) -> DataFrame:
        """Return all logged documents: index_name, doc_type, label, action, doc_id, doc, delivery."""
        return _explode_request_items(self.requests(), "delivery")

    def contents(self) -> DataFrame:
        """Return the index state: the latest document per ID, plus all documents without an ID."""
        key_cols = ["index_name", "doc_id"]
        fields = struct("delivery", "doc_type", "label", "action", "doc")
        items_df = self.items()
        latest_df = (
            items_df.filter(col("doc_id").isNotNull())
            .groupBy(*key_cols)
            .agg(F.max(fields).alias("v"))
        )
        no_id_df = items_df.filter(col("doc_id").isNull()).select(
            *key_cols, fields.alias("v")
        )
        return latest_df.unionByName(no_id_df).select(*key_cols, "v.*")


def _explode_request_items(requests_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    single_entry = struct(
        lit(None).cast("string").alias("action"), col("body").alias("doc")
    )
    is_bulk = col("path").endswith(BULK_ENDPOINT)
    entries = when(is_bulk, parse_bulk_items(col("body"))).otherwise(
        array(single_entry)
    )
    path_parts = split(regexp_replace("path", f"{BULK_ENDPOINT}$", ""), "/")
    return requests_df.select(
        *passthrough_cols,
        path_parts.alias("target"),
        inline(arrays_zip(col("labels").alias("label"), entries.alias("entry"))),
    ).select(
        get("target", 1).alias("index_name"),
        get("target", 2).alias("doc_type"),
        "label",
        "entry.action",
        get_json_object("entry.action", "$.index._id").alias("doc_id"),
        "entry.doc",
        *passthrough_cols,
    )


def _validate_request_items(requests_df: DataFrame) -> None:
    status = index_status(col("doc_id"), col("doc")).alias("status")
    rejected = (
        _explode_request_items(requests_df)
        .select("label", status)
        .filter(col("status") != "ok")
        .first()
    )
    if rejected:
        raise DeliveryError(
            f"document {rejected.label} was rejected: {rejected.status}"
        )
