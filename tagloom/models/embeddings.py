"""Short vectors for tags, close together for tags that the same addresses hold.

Every address starts with a random vector. Tags then take the mean of their addresses, and addresses
the mean of their tags, a few times over. That is a random projection of each tag's neighbourhood
(Chen and others, 2019). The work is linear in the edges, and no pair of tags is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tagloom.algorithms.tag_graph import BlockedGraph


def embed_tags(pairs: DataFrame, dimensions: int = 32, steps: int = 2) -> DataFrame:
    """Each ``tagid`` with its ``n_ips`` and a unit-length ``vector``; dot products are cosines."""
    graph = BlockedGraph.of(pairs)
    axes = [f"x{axis}" for axis in range(dimensions)]
    # Unlike averages, the sums share one count.
    means = [expr(f"sum({axis}) / count(*) AS {axis}") for axis in axes]
    tags = graph.tag_means({axis: _random_init(axis) for axis in axes})
    for step in range(steps):
        received = graph.relay(tags, axes, step).groupBy("tagid")
        tags = received.agg(count("*").alias("n_ips"), *means)
    unit_length = transform("vector", lambda value: value / col("length"))
    return (
        tags.select("tagid", "n_ips", array(*axes).alias("vector"))
        # As a plain column, the length could be inlined and computed again for every axis.
        .withColumn("length", explode(array(sqrt(_dot("vector", "vector"))))).select(
            "tagid", "n_ips", unit_length.alias("vector")
        )
    )


def nearest_tags(embeddings: DataFrame, tagid: str, places: int = 10) -> DataFrame:
    """The tags whose vectors lie closest to one tag's, with their ``cosine``."""
    wanted = embeddings.filter(col("tagid") == tagid).select("vector").first()
    if wanted is None:
        raise ValueError(f"the tag {tagid!r} has no vector")
    cosine = _dot("vector", lit(wanted.vector)).alias("cosine")
    others = embeddings.filter(col("tagid") != tagid).select("tagid", cosine)
    return others.orderBy(desc("cosine"), "tagid").limit(places)


def _random_init(axis: str) -> Column:
    """A repeatable random start for an address, quieter for one that holds many tags."""
    return xxhash64("ipid", lit(axis)) / 2.0**63 / sqrt("n_tags")


def _dot(one: Column | str, other: Column | str) -> Column:
    products = zip_with(one, other, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
