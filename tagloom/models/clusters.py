"""Cluster IPs by behaviour, using k-means on their scorecard tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_values,
    sort_array,
    struct,
)

from tagloom.models.features import (
    collect_feature_names,
    aggregate_feature_sets,
    build_weighted_vectors,
)
from tagloom.operators.slices import filter_tagged_rows
from tagloom.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and centroids.

    ``members``: ipid, cluster_id, sq_distance. ``centres``: cluster_id, size, mean (keyed by tag).
    """

    members: DataFrame
    centres: DataFrame


def cluster_profiles(
    tags: DataFrame, scorecard: DataFrame, k: int = 8, seed: int = 1
) -> Clustering:
    """Deterministically cluster the IPs that have at least one scorecard tag.

    IPs with identical tags are collapsed into one weighted point, so iteration cost scales with the
    number of distinct tag sets. Training runs until the cluster assignments stop changing.
    """
    ip_features = (
        filter_tagged_rows(tags)
        .join(scorecard, "tagid", "left_semi")
        .withColumnRenamed("tagid", "feature")
    )
    profiles = materialize(aggregate_feature_sets(ip_features))
    if profiles.isEmpty():
        points = profiles.select(
            "features", lit(1).alias("weight"), lit(0).alias("cluster_id")
        )
    else:
        vectors = build_weighted_vectors(
            profiles.select("features"), collect_feature_names(scorecard, "tagid")
        )
        estimator = KMeans(
            featuresCol="vector", weightCol="weight", predictionCol="cluster_id"
        )
        # Unlike the block solver, the row solver handles fewer than k distinct points.
        estimator.setParams(k=k, seed=seed, maxIter=300, tol=1e-9, solver="row")
        points = materialize(estimator.fit(vectors).transform(vectors).drop("vector"))

    centroids = broadcast_if_small(_compute_centroids(points))
    # For a binary vector x: |x - m|^2 = |m|^2 + the sum of (1 - 2 m[t]) over its tags t.
    centroid_sq_norm = aggregate(
        map_values("mean"), lit(0.0), lambda acc, m: acc + m * m
    )
    sq_distance = aggregate(
        "features", centroid_sq_norm, lambda acc, tag: acc + 1 - 2 * col("mean")[tag]
    )
    distances = points.join(centroids, "cluster_id").select(
        "features", "cluster_id", greatest(sq_distance, lit(0.0)).alias("sq_distance")
    )
    members = profiles.join(broadcast_if_small(distances), "features").drop("features")
    return Clustering(members, _compute_centroids(points))


def _compute_centroids(points: DataFrame) -> DataFrame:
    sizes = points.groupBy("cluster_id").agg(F.sum("weight").alias("size"))
    tag_counts = (
        points.select("cluster_id", "weight", explode("features").alias("tagid"))
        .groupBy("cluster_id", "tagid")
        .agg(F.sum("weight").alias("n_ips"))
    )
    tag_means = collect_list(struct("tagid", col("n_ips") / col("size")))
    return (
        tag_counts.join(sizes, "cluster_id")
        .groupBy("cluster_id", "size")
        .agg(map_from_entries(sort_array(tag_means)).alias("mean"))
    )
