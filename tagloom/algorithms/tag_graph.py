"""Propagate values from tags to their addresses and back, without shuffling one row per edge."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    size,
    when,
    xxhash64,
)

from tagloom.scratch import as_scratch_table, broadcast_if_small

EDGES_PER_BLOCK = 500_000
EDGES_PER_SHARD = 20_000

_MAX_ANCHOR_HOLDERS = 64
_STEPS_PER_PLAN = 10
_BRANCHING_STEPS_PER_PLAN = 2


@dataclass(frozen=True)
class BlockedGraph:
    """A bipartite graph of distinct address-tag pairs, partitioned by address into bounded blocks.

    A tag's value is shuffled once to each block containing the tag, which returns one partial sum.
    Each address is assigned a block by one of its rare tags, its anchor, to co-locate related
    addresses. Block assignment only affects where work runs and never changes a result.

    ``addresses`` has an ``ipid``, its numeric id ``address``, its ``block`` and its ``tagids``. A
    high-degree address (``is_wide``) has several rows and is spread over all tasks instead of one
    block. ``hubs`` are the high-degree tags, whose edges likewise span more than one shard.
    """

    addresses: DataFrame
    hubs: DataFrame
    n_blocks: int
    has_wide: bool

    @classmethod
    def of(cls, pairs: DataFrame) -> BlockedGraph:
        """Build the graph from non-null ``ipid`` and ``tagid`` pairs."""
        n_cores = pairs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(pairs.count() / EDGES_PER_BLOCK), n_cores)
        hubs = _find_hot_keys(pairs, "tagid")
        wide_ips = _find_hot_keys(pairs, "ipid")
        is_sharded = col("shard").isNotNull()
        n_ips = size("ipids")
        is_rare = ~is_sharded & n_ips.between(2, _MAX_ANCHOR_HOLDERS)
        # Anchor on the most frequent rare tag; the tag hash in the low bits breaks ties.
        anchor = when(is_rare, shiftleft(n_ips, 24) + pmod(F.hash("tagid"), 2**24))
        block_key = coalesce(F.max("anchor"), F.hash("ipid"))
        addresses = (
            pairs.join(hubs, "tagid", "left")
            .groupBy("tagid", _shard_id("ipid"))
            .agg(collect_set("ipid").alias("ipids"))
            .withColumn("anchor", anchor)
            .select("tagid", "anchor", explode("ipids").alias("ipid"))
            .join(wide_ips, "ipid", "left")
            .groupBy("ipid", _shard_id("tagid"))
            .agg(collect_list("tagid").alias("tagids"), block_key.alias("home"))
            .select(
                "ipid",
                monotonically_increasing_id().alias("address"),
                pmod(F.hash("home"), n_blocks).alias("block"),
                is_sharded.alias("is_wide"),
                "tagids",
            )
        )
        return cls(as_scratch_table(addresses), hubs, n_blocks, not wide_ips.isEmpty())

    def tag_means(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Return ``n_ips`` and the means of expressions on ``ipid`` and ``n_tags`` per ``tagid``."""
        edges = self.addresses.withColumn("n_tags", size("tagids"))
        if self.has_wide:
            degrees = broadcast_if_small(self._edges(wide=True).groupBy("ipid").count())
            edges = edges.join(degrees, "ipid", "left")
            edges = edges.withColumn("n_tags", coalesce("count", "n_tags"))
        edges = edges.select("ipid", "n_tags", explode("tagids").alias("tagid"))
        # Pre-aggregate hubs before the shuffle. For other edges, evaluate the expressions after it.
        hub_sums = (
            edges.join(self.hubs, "tagid", "left_semi")
            .groupBy("tagid")
            .agg(
                count("*").alias("n"), array(*map(F.sum, exprs.values())).alias("sums")
            )
        )
        n_ips = F.sum(coalesce("n", lit(1)))
        means = [
            (F.sum(coalesce(col("sums")[index], expr)) / n_ips).alias(name)
            for index, (name, expr) in enumerate(exprs.items())
        ]
        return (
            edges.join(self.hubs, "tagid", "left_anti")
            .unionByName(hub_sums, allowMissingColumns=True)
            .repartition("tagid")
            .groupBy("tagid")
            .agg(n_ips.alias("n_ips"), *means)
        )

    def relay(
        self, tag_values: DataFrame, columns: Sequence[str], step: int
    ) -> DataFrame:
        """Return each edge's ``tagid`` and ``address``, with ``columns`` averaged per address.

        ``step`` is the number of propagation steps that produced ``tag_values``. Several steps
        share one query plan, in which Spark shuffles the graph only once.
        """
        tag_values = tag_values.select("tagid", *columns)
        if (
            step
            and step % (_BRANCHING_STEPS_PER_PLAN if self.has_wide else _STEPS_PER_PLAN)
            == 0
        ):
            tag_values = as_scratch_table(tag_values)
        window = Window.partitionBy("address", "block")
        propagated = (
            self._routes.join(tag_values, "tagid")
            .repartitionById(self.n_blocks, "block")
            .select("tagid", "block", explode("holders").alias("address"), *columns)
            .select(
                "tagid",
                "address",
                *[avg(name).over(window).alias(name) for name in columns],
            )
        )
        if not self.has_wide:
            return propagated
        wide_edges = self._edges(wide=True)
        values_by_ip = wide_edges.join(tag_values, "tagid").groupBy("ipid")
        means = values_by_ip.agg(*[avg(name).alias(name) for name in columns])
        # Safe to broadcast: there is at most one wide address per EDGES_PER_SHARD input rows.
        return propagated.unionByName(
            wide_edges.join(broadcast(means), "ipid").drop("ipid")
        )

    @cached_property
    def _routes(self) -> DataFrame:
        grouped_edges = self._edges(wide=False).groupBy("tagid", "block")
        return as_scratch_table(
            grouped_edges.agg(collect_list("address").alias("holders"))
        )

    def _edges(self, *, wide: bool) -> DataFrame:
        addresses = self.addresses.filter(col("is_wide") == wide)
        tagid = explode("tagids").alias("tagid")
        return addresses.select("ipid" if wide else "block", "address", tagid)


def _find_hot_keys(pairs: DataFrame, end: str) -> DataFrame:
    """Return the addresses or tags whose rows span more than one shard, with their ``n_shards``."""
    n_shards = ceil(count("*") / EDGES_PER_SHARD).alias("n_shards")
    return broadcast_if_small(
        pairs.groupBy(end).agg(n_shards).filter(col("n_shards") > 1)
    )


def _shard_id(neighbour_col: str) -> Column:
    return pmod(xxhash64(neighbour_col), col("n_shards")).alias("shard")
