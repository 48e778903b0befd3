"""A table that supports upserts by key, rewriting only the affected hash buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tagloom.scratch import materialize
from tagloom.sinks.output_table import OutputTable

BUCKET_COLUMN = "bucket"
NUM_BUCKETS_CONF = "spark.tagloom.buckets"


class HashPartitionedTable(OutputTable):
    """A copy-on-write table partitioned by a hash of ``key``. Readers never need to merge rows.

    The first write fixes the number of buckets. It comes from ``spark.tagloom.buckets`` and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, BUCKET_COLUMN)
        self._key = key
        default = spark.conf.get(
            NUM_BUCKETS_CONF, spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._n_buckets = self.notes.get("buckets", default)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their buckets."""
        return (
            self.read(self._buckets_of(keys))
            .drop(BUCKET_COLUMN)
            .join(keys, self._key, "left_semi")
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        *,
        batch_id: int | None = None,
        notes: dict[str, str] | None = None,
    ) -> None:
        """Upsert ``df`` by key, or combine it with the existing rows using ``merge_fn`` if given.

        Replaying the last ``batch_id`` is a no-op.
        """
        if self.has_batch(batch_id):
            return
        affected_buckets = []
        if self.version:
            df = materialize(df)
            affected_buckets = self._buckets_of(df)
            existing_df = self.read(affected_buckets).drop(BUCKET_COLUMN)
            if merge_fn:
                df = merge_fn(df.unionByName(existing_df))
            else:
                df = df.unionByName(existing_df.join(df, self._key, "left_anti"))
        # Unlike repartition, rebalance splits a bucket that is skewed by a hot key.
        bucketed_df = self._with_bucket(df).hint("rebalance", BUCKET_COLUMN)
        notes = {**(notes or {}), "buckets": self._n_buckets}
        self.replace(bucketed_df, affected_buckets, batch_id=batch_id, notes=notes)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self._key), int(self._n_buckets))
        return df.withColumn(BUCKET_COLUMN, bucket.cast("string"))

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [
            row[0]
            for row in self._with_bucket(df).select(BUCKET_COLUMN).distinct().collect()
        ]
