"""Tests that trained models optimise their objective or generalise to held-out data."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tagloom.algorithms import bitsets
from tagloom.jobs import learning
from tagloom.models import logistic
from tagloom.models.clusters import cluster_profiles
from tagloom.models.forecast import forecast_tags
from tagloom.operators.slices import entity_tag_pairs, on_day
from tagloom.plans.common_sql import LABELS_CTE, OBSERVATIONS_CTE
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.sources.tables import InputTables
from tests.sample_tables import POINTS
from tests.support import (
    FIVE_TOKENS,
    FOUR_TOKENS,
    assert_rows_equal,
    make_df,
    rows_of,
    run_sql,
    collect_sets_by_key,
    make_tag_rows,
)


@pytest.fixture(scope="module")
def standard(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.01"))


@pytest.fixture(params=["awkward", "standard"])
def tables(request, spark, awkward_dir, standard):
    return InputTables(spark, awkward_dir) if request.param == "awkward" else standard


def select(tables, statement):
    return rows_of(run_sql(tables.folder, statement))


def read_output_table(spark, output, name):
    return OutputTable.open(spark, f"{output}/{name}").read()


def test_learned_scorecard_minimises_regularised_log_loss(tables, output):
    labels_sql = f"WITH {LABELS_CTE} FROM judged SEMI JOIN profile_tag_ip USING (ipid)"
    labels = dict(select(tables, labels_sql))
    tags_by_ip = collect_sets_by_key(
        select(tables, "SELECT DISTINCT ipid, tagid FROM profile_tag_ip")
    )
    result = learning.write_learned_scorecard(
        tables.tags(), tables.scorecard(), tables.verdicts(), output
    ).collect()
    x = np.array(
        [
            [*(row.tagid in tags_by_ip.get(ip, ()) for row in result), 1]
            for ip in labels
        ],
        float,
    )
    y = np.array(list(labels.values()), float)
    penalty = np.array([0.005] * len(result) + [0])

    def objective(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty @ w**2

    optimum = np.zeros(len(penalty))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimum))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalty)
        optimum -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 2 * penalty * optimum
        )

    learned = np.array([*(row.weight for row in result), result[0].intercept])
    assert objective(learned) - objective(optimum) < 1e-5
    assert [row.n_ips for row in result] == list(x.sum(axis=0)[:-1])
    assert {row.tagid: row.points for row in result} == POINTS


def test_single_class_labels_yield_null_weights_and_constant_predictions(
    spark, scorecard, output
):
    tags = make_df(
        spark,
        make_tag_rows("203.0.113.1", FIVE_TOKENS)
        + make_tag_rows("203.0.113.2", FOUR_TOKENS),
        schemas.TAGS,
    )
    verdicts = make_df(
        spark, [(1, "203.0.113.1", True, datetime(2020, 6, 1))], schemas.VERDICTS
    )
    weights = logistic.learn_scorecard(tags, scorecard, verdicts)
    assert weights.select("weight", "intercept").collect() == [(None, None)] * len(
        POINTS
    )
    predictions = learning.train_address_classifier(tags, verdicts, output)
    assert [row.probability for row in predictions.collect()] == pytest.approx(
        [2 / 3] * 2
    )


def test_classifier_meets_holdout_auc_and_can_be_reloaded(spark, standard, output):
    rows = learning.train_address_classifier(
        standard.tags(), standard.verdicts(), output
    ).collect()
    held_out = [row for row in rows if row.data_split == "test"]
    positive_probs = np.array([row.probability for row in held_out if row.malicious])
    negative_probs = np.array(
        [row.probability for row in held_out if not row.malicious]
    )
    auc = np.mean(np.sign(positive_probs[:, None] - negative_probs) + 1) / 2
    assert auc >= 0.7
    assert read_output_table(spark, output, "report").first().test_auc == pytest.approx(
        auc
    )
    predictions = learning.classify_addresses(
        standard.tags(), f"{output}/model", f"{output}/again"
    )
    assert_rows_equal(predictions, [(row.ipid, row.probability) for row in rows])


def test_classifier_auc_improves_with_more_training_data(spark, data_root, output):
    tables = InputTables(spark, str(data_root / "sf0.1"))
    learning.train_address_classifier(tables.tags(), tables.verdicts(), output)
    assert read_output_table(spark, output, "report").first().test_auc >= 0.78


def test_classifier_has_no_test_label_leakage(spark, awkward_dir, output):
    tables = InputTables(spark, awkward_dir)
    is_test = col("ipid").rlike("[05]$")
    flipped = tables.verdicts().withColumn("malicious", col("malicious") != is_test)
    first, second = (
        learning.train_address_classifier(tables.tags(), verdicts, output)
        for verdicts in (tables.verdicts(), flipped)
    )
    assert rows_of(first) != rows_of(second)
    assert rows_of(first.drop("malicious")) == rows_of(second.drop("malicious"))


def test_clustering_converges_to_k_means_solution(spark, tables, output):
    scorecard_tags_sql = (
        "SELECT ipid, tagid FROM profile_tag_ip JOIN scorecard USING (tagid)"
    )
    tags_by_ip = collect_sets_by_key(
        select(tables, f"{scorecard_tags_sql} WHERE dt = '2020-06-07'")
    )
    members = rows_of(
        learning.cluster_day(tables.tags(), tables.scorecard(), output, "2020-06-07")
    )
    addresses, cluster_ids, distances = map(np.array, zip(*members))
    x = np.array([[tag in tags_by_ip[ip] for tag in POINTS] for ip in addresses], float)
    centroids = np.array(
        [x[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    squared_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(addresses) == sorted(tags_by_ip)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(x)), cluster_ids], abs=1e-9
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-9) >= 0.99
    assert distances.sum() <= 0.8 * ((x - x.mean(axis=0)) ** 2).sum()
    for centre in read_output_table(spark, output, "centres").collect():
        assert centre.size == sum(cluster_ids == centre.cluster_id)
        mean = [centre.mean.get(tag, 0) for tag in POINTS]
        assert mean == pytest.approx(centroids[centre.cluster_id])

    repartitioned = on_day(tables.tags(), "2020-06-07").repartition(5)
    assert_rows_equal(
        cluster_profiles(repartitioned, tables.scorecard()).members, members
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, scorecard):
    rows = (
        make_tag_rows("a", FIVE_TOKENS)
        + make_tag_rows("b", FIVE_TOKENS)
        + make_tag_rows("c", FOUR_TOKENS)
    )
    a, b, c = rows_of(
        cluster_profiles(make_df(spark, rows, schemas.TAGS), scorecard).members
    )
    assert a[1] == b[1] != c[1] and a[2] == b[2] == c[2] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_outperforms_popularity_baseline(spark, data_root, scale, output):
    tables = InputTables(spark, str(data_root / scale))
    observations = select(
        tables,
        f"WITH {OBSERVATIONS_CTE} SELECT ipid, tagid, d < '2020-06-07' FROM seen",
    )
    tags_by_ip = collect_sets_by_key(
        (ip, tag) for ip, tag, is_history in observations if is_history
    )
    held_out = {(ip, tag) for ip, tag, is_history in observations if not is_history}
    tag_counts = Counter(tag for tags in tags_by_ip.values() for tag in tags)
    popular = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    baseline = {
        (ip, tag)
        for ip in tags_by_ip
        for tag in [t for t in popular if t not in tags_by_ip[ip]][:5]
    }

    rows = rows_of(learning.forecast_new_tags(tables.tags(), output, "2020-06-07"))
    predicted = {(ip, tag) for ip, _, tag in rows}
    assert {(ip, rank) for ip, rank, _ in rows} == {
        (ip, n + 1) for ip in tags_by_ip for n in range(5)
    }
    assert len(predicted) == len(rows)
    assert all(tag in tag_counts and tag not in tags_by_ip[ip] for ip, tag in predicted)
    hits = len(predicted & held_out), len(baseline & held_out)
    assert read_output_table(spark, output, "report").first() == hits
    assert hits[0] > hits[1]


def test_matrix_and_join_forecasts_match(spark, awkward_dir, monkeypatch):
    history = entity_tag_pairs(InputTables(spark, awkward_dir).entity_tags())
    all_tags_except_common = history.filter("tagid != 'common'").withColumn(
        "ipid", lit("collector")
    )
    history = history.union(all_tags_except_common)
    matrix_forecast = forecast_tags(history)
    monkeypatch.setattr(bitsets, "MAX_TAGS", 2)
    join_forecast = forecast_tags(history)
    assert_rows_equal(
        matrix_forecast.voted.filter("ipid = 'collector'"), [("collector", 1, "common")]
    )
    assert_rows_equal(join_forecast.voted, rows_of(matrix_forecast.voted))
    assert_rows_equal(join_forecast.baseline, rows_of(matrix_forecast.baseline))


@pytest.mark.parametrize("max_tags", [bitsets.MAX_TAGS, 2])
def test_forecast_voting_matches_brute_force(spark, monkeypatch, max_tags):
    rng = random.Random(7)
    tag_groups = [
        [f"{i}-{group}" for i in range(rng.choice([1, 1, 2, 7]))] for group in range(80)
    ]
    tags_by_ip = {
        f"a{n}": set().union(*rng.sample(tag_groups, rng.randint(1, 30)))
        for n in range(60)
    }
    tags_by_ip["loner"] = {"unshared"}
    tag_counts = Counter(tag for tags in tags_by_ip.values() for tag in tags)
    pair_counts = Counter(
        pair for tags in tags_by_ip.values() for pair in permutations(tags, 2)
    )

    def get_top_candidates(tags):
        def sort_key(candidate):
            counts = [(pair_counts[tag, candidate], tag_counts[tag]) for tag in tags]
            votes = sum(
                math.ceil(n * 10**6 / (tag_count + 5))
                for n, tag_count in counts
                if n >= 2
            )
            return -votes, -tag_counts[candidate], candidate

        return enumerate(sorted(tag_counts.keys() - tags, key=sort_key)[:5], 1)

    monkeypatch.setattr(bitsets, "MAX_TAGS", max_tags)
    history = make_df(
        spark,
        [(ip, tag) for ip in tags_by_ip for tag in tags_by_ip[ip]],
        schemas.ENTITY_TAGS,
    )
    assert_rows_equal(
        forecast_tags(history).voted,
        [
            (ip, *ranked_tag)
            for ip in tags_by_ip
            for ranked_tag in get_top_candidates(tags_by_ip[ip])
        ],
    )


def test_embeddings_recover_synthetic_tag_groups_despite_scanner(spark, output):
    rng = random.Random(6)
    tag_groups = [[f"kit{group:02d}-{i}" for i in range(8)] for group in range(20)]
    pairs = [
        (f"a{n}", tag)
        for n in range(600)
        for tag in ["common", *rng.sample(tag_groups[n % 20], 3)]
    ]
    pairs += [("scanner", tag) for group in tag_groups for tag in group] + [
        (None, "x"),
        ("a0", None),
    ]
    rows = learning.write_tag_embeddings(
        make_df(spark, pairs, schemas.ENTITY_TAGS), output
    ).collect()
    vectors = np.array([row.vector for row in rows])
    assert len(rows) == 161 and np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:8]
    group_ids = np.array([row.tagid[:5] for row in rows])
    assert np.mean(group_ids[neighbours] == group_ids[:, None]) > 0.95
    nearest = learning.find_nearest_tags(spark, output, tag_groups[0][0], places=3)
    assert {row.tagid for row in nearest.collect()} < set(tag_groups[0][1:])


def test_cooccurring_tags_of_held_out_addresses_have_similar_embeddings(
    standard, output
):
    pairs = standard.entity_tags()
    is_held_out = col("ipid").rlike("[05]$")
    embeddings = learning.write_tag_embeddings(pairs.filter(~is_held_out), output)
    vectors = {row.tagid: row.vector for row in embeddings.collect()}
    held_out_tag_sets = collect_sets_by_key(rows_of(pairs.filter(is_held_out))).values()
    in_vocab_tags = [sorted(tags & vectors.keys()) for tags in held_out_tag_sets]
    rng = random.Random(8)
    positive_pairs = [
        rng.sample(tags, 2) for tags in in_vocab_tags if len(tags) > 1 for _ in range(5)
    ]
    anchors, positives = (
        np.array([vectors[tag] for tag in side]) for side in zip(*positive_pairs)
    )
    negatives = np.roll(positives, 100, axis=0)
    assert (
        np.mean((anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1))
        > 0.7
    )
