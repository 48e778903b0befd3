"""Prepare and inspect the documents that are queued for the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, struct

from tagloom.functions.strict_json import index_status, json_field_types


def get_latest_versions(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest record per ``doc_id`` by ``updated_at``, breaking ties by highest ``record_id``.

    Partial aggregation means each task shuffles only one version of a document, however many it has.
    """
    latest = F.max(struct("updated_at", "record_id", "doc")).alias("newest")
    versions = records.groupBy("doc_id").agg(latest, *extra_aggs)
    extra_cols = [name for name in versions.columns if name not in ("doc_id", "newest")]
    return versions.select(
        "doc_id", "newest.record_id", "newest.updated_at", "newest.doc", *extra_cols
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the latest version per ``doc_id``, plus the distinct records that have no ``doc_id``.

    Tasks write to the index in no particular order, so older versions must not be sent at all.
    """
    non_null_docs = records.filter(col("doc").isNotNull())
    latest_versions = get_latest_versions(
        non_null_docs.filter(col("doc_id").isNotNull())
    )
    return latest_versions.unionByName(
        non_null_docs.filter(col("doc_id").isNull()).distinct()
    )


def as_documents(records: DataFrame) -> DataFrame:
    """Select non-null documents for index requests, labelled with their ``record_id``."""
    label = col("record_id").cast("string").alias("label")
    return records.filter(col("doc").isNotNull()).select(label, "doc_id", "doc")


def with_index_status(records: DataFrame) -> DataFrame:
    """Add ``status`` to each distinct record: ``ok``, or the reason the index would reject it."""
    return records.distinct().withColumn(
        "status", index_status(col("doc_id"), col("doc"))
    )


def count_field_types(records: DataFrame) -> DataFrame:
    """Count records per top-level ``field`` and ``json_type``, flagging fields with conflicting types."""
    fields = (
        records.select("record_id", "doc")
        .distinct()
        .select(explode(json_field_types(col("doc"))).alias("field", "json_type"))
    )
    n_types = count_if(col("json_type") != "null").over(Window.partitionBy("field"))
    return (
        fields.groupBy("field", "json_type")
        .agg(count("*").alias("n_records"))
        .withColumn("has_conflict", n_types > 1)
    )
