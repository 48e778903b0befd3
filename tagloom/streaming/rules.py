"""Association rules updated incrementally from a stream of address-tag pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, explode, lit, when

from tagloom.operators.association import (
    RULE_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    filter_strong_rules,
    with_metrics,
)
from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets, pair_statistics
from tagloom.operators.slices import filter_tagged_rows
from tagloom.scratch import broadcast_if_small, materialize
from tagloom.sinks.keyed_table import HashPartitionedTable
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.streaming.job import StreamJob

_MEMBERSHIP_KEY = ["ipid", "tagid"]


class IncrementalRules(StreamJob):
    """Refresh the strong association rules after each batch from cumulative counts.

    Pairs are counted only for frequent tags. Each batch adds the pairs formed between its new rows
    and the other tags of the same address. When a tag becomes frequent, its pair counts are
    backfilled once from the stored rows of the addresses that have it. Only this backfill needs a
    full scan; otherwise a batch touches just the hash buckets of its own addresses.
    """

    schema = schemas.ENTITY_TAGS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, output)
        self.table = OutputTable(spark, f"{output}/rules")
        self._held = HashPartitionedTable(spark, f"{output}/held", "ipid")
        # The row with a null tag stores the total address count.
        self._tag_counts = HashPartitionedTable(spark, f"{output}/tag_counts", "tagid")
        # A self-pair (tag_a == tag_b) marks a tag whose pair counts are being tracked.
        self._pair_counts = OutputTable(spark, f"{output}/pair_counts")
        self._thresholds = thresholds

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_tagged_rows(df)

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        batch_id_col = lit(batch_id).cast("long")
        pairs = materialize(batch_df.distinct().withColumn("first_batch", batch_id_col))
        self._held.merge(pairs, _get_first_batches, batch_id=batch_id)
        baskets = self._held.rows_of(
            broadcast_if_small(pairs.select("ipid").distinct())
        )
        is_new = (col("first_batch") == batch_id_col).alias("is_new")
        batch_baskets = materialize(baskets.select(*_MEMBERSHIP_KEY, is_new))
        frequent_tags = self._count_tags(batch_baskets, batch_id)
        if not self._pair_counts.has_batch(batch_id):
            counts = self._count_pairs(batch_baskets, frequent_tags)
            self._pair_counts.replace(counts, batch_id=batch_id)
        pairs = self._pair_counts.read().filter(col("tag_a") != col("tag_b"))
        rules = filter_strong_rules(
            with_metrics(pair_statistics(pairs, frequent_tags)), self._thresholds
        )
        self.table.replace(rules.select(*RULE_COLUMNS))

    def _count_tags(self, batch_baskets: DataFrame, batch_id: int | None) -> DataFrame:
        """Merge the batch into the stored tag counts and return the counts of frequent tags."""
        addresses = batch_baskets.groupBy("ipid").agg(
            bool_and("is_new").alias("is_new")
        )
        new_rows = batch_baskets.unionByName(
            addresses, allowMissingColumns=True
        ).filter("is_new")
        deltas = _sum_counts_by_tag(new_rows.withColumn("n_tag", lit(1)))
        self._tag_counts.merge(deltas, _sum_counts_by_tag, batch_id=batch_id)
        counts = self._tag_counts.read().select("tagid", "n_tag")
        n_baskets = counts.filter(col("tagid").isNull()).agg(F.max("n_tag")).scalar()
        tags = counts.filter(col("tagid").isNotNull()).withColumn(
            "n_baskets", n_baskets
        )
        return broadcast_if_small(tags.filter(self._thresholds.is_frequent("n_tag")))

    def _count_pairs(
        self, batch_baskets: DataFrame, frequent_tags: DataFrame
    ) -> DataFrame:
        """Return pair counts for frequent tags: stored counts plus batch and backfill deltas."""
        tags = frequent_tags.select("tagid")
        counts = tags.select(
            *[col("tagid").alias(name) for name in PAIR_COLUMNS], lit(0).alias("n")
        )
        baskets = batch_baskets
        if self._pair_counts.version:
            stored_counts = self._pair_counts.read().withColumnRenamed("count_ab", "n")
            tracked_tags = stored_counts.select(col("tag_a").alias("tagid"))
            promoted_tags = broadcast_if_small(tags.subtract(tracked_tags))
            memberships = self._held.read().select(*_MEMBERSHIP_KEY)
            backfill_keys = broadcast_if_small(
                memberships.join(promoted_tags, "tagid").select("ipid").distinct()
            )
            baskets = (
                batch_baskets.unionByName(
                    memberships.join(backfill_keys, "ipid"), allowMissingColumns=True
                )
                .join(promoted_tags.withColumn("promoted", lit(True)), "tagid", "left")
                .groupBy(*_MEMBERSHIP_KEY)
                .agg(bool_or(col("is_new") | col("promoted")).alias("is_new"))
            )
            for name in PAIR_COLUMNS:
                stored_counts = stored_counts.join(tags.toDF(name), name, "left_semi")
            counts = counts.unionByName(stored_counts)
        deltas = _compute_pair_deltas(baskets.join(tags, "tagid"))
        return (
            counts.unionByName(deltas)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("n").alias("count_ab"))
        )


def _compute_pair_deltas(memberships: DataFrame) -> DataFrame:
    """Return signed deltas in ``n``: pair counts with the new tags minus counts without them."""
    signs = when(col("is_new"), lit([1])).otherwise(lit([1, -1]))
    signed_rows = materialize(memberships).withColumn("sign", explode(signs))
    pairs = count_baskets(
        Baskets(signed_rows, ("ipid", "sign"), population=col("sign"))
    ).pairs
    return pairs.select(*PAIR_COLUMNS, (col("population") * col("count_ab")).alias("n"))


def _sum_counts_by_tag(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tagid").agg(F.sum("n_tag").alias("n_tag"))


def _get_first_batches(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_MEMBERSHIP_KEY).agg(
        F.min("first_batch").alias("first_batch")
    )
