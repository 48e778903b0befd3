"""A table that mirrors the search index, fed from the document queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagloom.functions.days import format_day
from tagloom.operators.index_queue import get_latest_versions
from tagloom.sinks.keyed_table import BUCKET_COLUMN, HashPartitionedTable
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.streaming.job import StreamJob


class IndexCopy(StreamJob):
    """Upsert each document's latest version from a queue with duplicate and out-of-order records.

    The table has one row per id, and a batch rewrites only the hash buckets of its ids. Duplicates
    share the same ``updated_at``, so deduplication reads only the batch's day partitions.
    """

    schema = schemas.INDEX_RECORDS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = HashPartitionedTable(spark, f"{output}/documents", "doc_id")
        self._seen = OutputTable(spark, f"{output}/seen", "update_day")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=["doc_id", "doc"])

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        ids = batch_df.select(
            "record_id", "doc_id", format_day(col("updated_at")).alias("update_day")
        )
        seen = self._seen.append(ids.distinct(), batch_id=batch_id)
        new_ids = (
            seen.rows if seen.earlier is None else seen.rows.subtract(seen.earlier)
        )
        count_increments = new_ids.select("doc_id", lit(1).alias("n_versions"))
        versions = batch_df.withColumn("n_versions", lit(0))
        updates = versions.unionByName(count_increments, allowMissingColumns=True)
        self.table.merge(_merge_versions(updates), _merge_versions, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(BUCKET_COLUMN)


def _merge_versions(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, F.sum("n_versions").alias("n_versions"))
