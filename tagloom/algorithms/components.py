"""Connected components of a graph of any size and diameter.

The large-star/small-star algorithm (Kiveris et al., 2014) needs only ``min`` aggregates and
equi-joins, and its iteration count grows logarithmically with graph size. Between iterations, each
task contracts the edges in its partition, which resolves most small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from tagloom.scratch import as_scratch_table, broadcast_if_small, materialize
from tagloom.workers import coalesce_batches, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (min node) and component ``size``."""
    parent_edges = edges.filter(col(one) != col(other)).select(
        greatest(one, other).alias("node"), least(one, other).alias("parent")
    )
    while True:
        parent_edges = materialize(
            parent_edges.distinct().mapInArrow(_contract_edges, parent_edges.schema)
        )
        if _is_star_forest(parent_edges):
            break
        parent_edges = _small_star(as_scratch_table(_large_star(parent_edges)))

    sizes = broadcast_if_small(
        parent_edges.groupBy("parent").agg((count("*") + 1).alias("size"))
    )
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return (
        parent_edges.unionByName(roots)
        .join(sizes, "parent")
        .select("node", col("parent").alias("component"), "size")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("parent"), "node").alias("lowest")
    )
    return edges.join(broadcast_if_small(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("parent") > col("node")
    )
    return larger.select(col("parent").alias("node"), col("lowest").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .select(
            explode(array("node", "parent")).alias("node"),
            col("lowest").alias("parent"),
        )
        .filter(col("node") != col("parent"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    has_parent = bool_or(col("parent") < col("node"))
    unconverged = (has_parent & (count("*") > 1)).alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(unconverged)
        .filter("unsettled")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into a star forest with the same connectivity."""
    for chunk in coalesce_batches(batches, EDGES_PER_CHUNK):
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        left, right = (
            pc.index_in(column, nodes).to_numpy() for column in chunk.columns
        )
        root = np.arange(len(nodes))
        while not np.array_equal(left := root[left], right := root[right]):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], chunk.schema
        )
