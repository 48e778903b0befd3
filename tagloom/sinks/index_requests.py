"""Build search service requests from documents, independently of the destination.

Document rows have a ``label`` identifying their source, a nullable ``doc_id``, and the ``doc``.
Request rows have a ``path``, a ``body``, their documents' ``labels``, and a ``repeatable`` flag
that marks the request as idempotent.
"""

import re
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit

from tagloom.functions.documents import BULK_DOC_TYPE, DEFAULT_INDEX, SINGLE_DOC_TYPE
from tagloom.sinks.bulk_files import (
    MAX_BULK_BYTES,
    as_tuples,
    chunk_rows,
    build_bulk_entry,
)
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BULK_ENDPOINT = "/_bulk"
MAX_BULK_DOCUMENTS = 1000

_REQUEST_COLUMNS = "path string, body string, labels array<string>, repeatable boolean"


class DeliveryError(RuntimeError):
    """The destination rejected a request or one of its documents."""


class Destination(Protocol):
    """A sink for index requests, identified by its ``location``."""

    location: str

    def send(self, requests: DataFrame) -> DataFrame:
        """Eagerly send all requests or raise. Return ``path`` and ``n_documents`` per request."""


def build_bulk_requests(
    documents: DataFrame,
    index: str = DEFAULT_INDEX,
    doc_type: str | None = BULK_DOC_TYPE,
    max_documents: int = MAX_BULK_DOCUMENTS,
    max_bytes: int = MAX_BULK_BYTES,
) -> DataFrame:
    """Batch each partition's documents into size-limited bulk requests, without a shuffle.

    Requests are never empty, and a document larger than ``max_bytes`` gets its own request. Pass
    ``doc_type=None`` for services that no longer support document types.
    """
    if max_documents < 1 or max_bytes < 1:
        raise ValueError("a bulk request must have room for a document")
    path = _index_path(index, doc_type) + BULK_ENDPOINT

    def build_partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(as_tuples(batches), max_documents, max_bytes):
            entries, labels, has_id_flags = zip(*chunk)
            yield pa.record_batch(
                {
                    "path": [path],
                    "body": [b"".join(entries).decode()],
                    "labels": pa.array([labels], pa.list_(pa.string())),
                    "repeatable": [all(has_id_flags)],
                }
            )

    entry = concat(build_bulk_entry(index, col("doc_id"), col("doc")), lit("\n"))
    return documents.select(
        entry.cast("binary").alias("text"),
        "label",
        col("doc_id").isNotNull().alias("has_id"),
    ).mapInArrow(build_partition_requests, _REQUEST_COLUMNS)


def build_single_requests(
    documents: DataFrame, index: str = DEFAULT_INDEX, doc_type: str = SINGLE_DOC_TYPE
) -> DataFrame:
    """Build one request per document, with the body unchanged and the id left to the service."""
    return documents.select(
        lit(_index_path(index, doc_type)).alias("path"),
        col("doc").alias("body"),
        array("label").alias("labels"),
        lit(False).alias("repeatable"),
    )


def _index_path(index: str, doc_type: str | None) -> str:
    if not re.fullmatch(r"[a-z0-9][a-z0-9_.-]{0,254}", index):
        raise ValueError(f"{index!r} is not a valid index name")
    if doc_type and not re.fullmatch(r"[\w-]+", doc_type, re.ASCII):
        raise ValueError(f"{doc_type!r} is not a valid document type")
    return f"/{index}/{doc_type}" if doc_type else f"/{index}"
