"""Tests that tag embeddings match iterative neighbour averaging regardless of graph sharding."""

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from tagloom import scratch
from tagloom.algorithms import tag_graph
from tagloom.models.embeddings import embed_tags
from tagloom.operators.slices import entity_tag_pairs
from tagloom.sources import schemas
from tests.graphs import generate_clustered_pairs, neighbours
from tests.support import make_df, session_settings, measure_shuffle_bytes


@pytest.mark.parametrize(("shard", "steps"), [(20_000, 2), (20, 3), (20, 0)])
def test_embeddings_match_numpy_reference(spark, monkeypatch, shard, steps):
    monkeypatch.setattr(tag_graph, "EDGES_PER_SHARD", shard)
    rows = generate_clustered_pairs(90)
    pairs = entity_tag_pairs(make_df(spark, rows, schemas.ENTITY_TAGS))
    tags_by_ip, ips_by_tag = neighbours(rows)
    noise = array(*[xxhash64("ipid", lit(f"x{axis}")) / 2.0**63 for axis in range(3)])
    seeds = dict(pairs.select("ipid", noise).collect())

    def average_neighbours(values, adjacency):
        return {
            key: np.mean([values[node] for node in nodes], axis=0)
            for key, nodes in adjacency.items()
        }

    expected = average_neighbours(
        {ip: seeds[ip] / np.sqrt(len(tags_by_ip[ip])) for ip in tags_by_ip}, ips_by_tag
    )
    for _ in range(steps):
        expected = average_neighbours(
            average_neighbours(expected, tags_by_ip), ips_by_tag
        )
    actual = embed_tags(pairs, 3, steps).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (tag, len(ips_by_tag[tag])) for tag in expected
    )
    for tag, _, vector in actual:
        assert vector == pytest.approx(
            expected[tag] / np.linalg.norm(expected[tag]), abs=1e-12
        )


def test_vectors_are_not_shuffled_once_per_edge(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    rows = generate_clustered_pairs(3000)
    pairs = entity_tag_pairs(make_df(spark, rows, schemas.ENTITY_TAGS))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        _, n_bytes = measure_shuffle_bytes(spark, lambda: embed_tags(pairs).collect())
    assert n_bytes < len(rows) * 32 * 8
