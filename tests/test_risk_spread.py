"""Check that risk propagation matches iterative averaging without reshuffling all edges per step."""

from statistics import fmean

import pytest

from tagloom import scratch
from tagloom.algorithms import tag_graph
from tagloom.operators.slices import entity_tag_pairs
from tagloom.operators.verdicts import propagate_risk
from tagloom.sources import schemas
from tests.graphs import generate_clustered_pairs, neighbours
from tests.support import (
    assert_rows_equal,
    make_df,
    session_settings,
    measure_shuffle_bytes,
)

LABELS = {f"a{n}": n % 2 == 0 for n in range(0, 90, 7)}


def compute_risks(spark, rows, steps, prior=0.5):
    verdict_rows = [(ip, malicious, 0, 0) for ip, malicious in LABELS.items()]
    schema = "ipid string, malicious boolean, decided_at long, verdict_id long"
    pairs = entity_tag_pairs(make_df(spark, rows, schemas.ENTITY_TAGS))
    return propagate_risk(
        pairs, make_df(spark, verdict_rows, schema), steps, prior
    ).toArrow()


@pytest.mark.parametrize(("shard", "steps"), [(20_000, 11), (20, 3), (20, 0)])
def test_risks_match_reference_implementation(spark, monkeypatch, shard, steps):
    monkeypatch.setattr(tag_graph, "EDGES_PER_SHARD", shard)
    rows = generate_clustered_pairs(90)
    tags_by_ip, ips_by_tag = neighbours(rows)
    risks = {ip: LABELS.get(ip, 0.3) for ip in tags_by_ip}
    for _ in range(steps):
        tag_risks = {tag: fmean(map(risks.get, ips)) for tag, ips in ips_by_tag.items()}
        risks = {
            ip: LABELS.get(ip, fmean(map(tag_risks.get, tags)))
            for ip, tags in tags_by_ip.items()
        }
    expected = [(ip, ip in LABELS, float(risk)) for ip, risk in risks.items()]
    assert_rows_equal(compute_risks(spark, rows, steps, 0.3), expected)


def test_each_additional_step_shuffles_few_bytes_per_edge(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    rows = generate_clustered_pairs(3000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        _, one_step_bytes = measure_shuffle_bytes(
            spark, lambda: compute_risks(spark, rows, 1)
        )
        _, ten_step_bytes = measure_shuffle_bytes(
            spark, lambda: compute_risks(spark, rows, 10)
        )
    assert (ten_step_bytes - one_step_bytes) / 9 < 15 * len(rows)
