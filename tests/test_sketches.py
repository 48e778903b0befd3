"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, lit

from tagloom.jobs import upkeep
from tagloom.operators import sketches
from tagloom.plans import association, score_reports, tags
from tagloom.plans.common_sql import (
    IS_VALID_DAY,
    OBSERVATIONS_CTE,
    pair_metrics_ctes,
    scored,
)
from tests.support import rows_of, run_sql


@pytest.fixture(params=["awkward", "standard"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_approx_reach_is_close_to_exact_counts(spark, folder):
    statement = f"""
        WITH {OBSERVATIONS_CTE}
        SELECT tagid, e.d::VARCHAR, count(*) FILTER (s.d = e.d), count(DISTINCT ipid)
        FROM (SELECT DISTINCT tagid, d FROM seen) e JOIN seen s USING (tagid)
        WHERE s.d BETWEEN e.d - 6 AND e.d GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in rows_of(run_sql(folder, statement))}
    estimated = {
        row[:2]: row[2:] for row in rows_of(tags.approx_tag_reach(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_stored_sketches_stay_small_and_merge_across_batches(spark, output):
    for day, start_id in (("2020-06-01", 0), ("2020-06-02", 100_000)):
        batch_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS ipid", "'t' AS tagid"
        )
        summaries = upkeep.write_reach_summaries(
            batch_df.withColumn("dt", lit(day)), output
        )
    assert max(len(row.summary) for row in summaries.collect()) < 17_000
    reach = upkeep.estimate_reach(spark, output, "2020-06-01", "2020-06-02")
    assert reach.first().n_ips == pytest.approx(300_000, rel=0.03)


def test_approx_quantiles_have_bounded_rank_error(spark, folder):
    scores_by_day = defaultdict(list)
    statement = f"WITH {scored()} SELECT tag_time, score FROM scores"
    for day, score in rows_of(run_sql(folder, statement)):
        scores_by_day[day].append(score)
    estimates = rows_of(score_reports.approx_score_quantiles(spark, folder))
    assert len(estimates) == 5 * len(scores_by_day)
    for day, percentile, n_scored, score in estimates:
        sorted_scores = sorted(scores_by_day[day])
        assert n_scored == len(sorted_scores) and score in sorted_scores
        assert (
            bisect_left(sorted_scores, score)
            <= (percentile / 100 + 0.002) * n_scored + 1
        )
        assert (
            bisect_right(sorted_scores, score)
            >= (percentile / 100 - 0.002) * n_scored - 1
        )


def test_finds_all_heavy_hitters(spark, folder):
    statement = f"""
        SELECT dt, name, value, count(*), (sum(count(*)) OVER (PARTITION BY dt, name))::BIGINT
        FROM (UNPIVOT profile_tag_ip ON ipid, tagid) WHERE {IS_VALID_DAY} GROUP BY dt, name, value"""
    exact = {row[:3]: row[3:] for row in rows_of(run_sql(folder, statement))}
    estimated = {
        row[:3]: row[3:] for row in rows_of(tags.heavy_hitter_keys(spark, folder))
    }
    assert {
        key for key, (n, total) in exact.items() if n > 0.002 * total
    } <= estimated.keys()
    for key, (estimate, n_total) in estimated.items():
        n, total = exact[key]
        assert (
            n_total == total
            and n >= 0.001 * total
            and abs(estimate - n) <= 0.001 * total
        )


def test_finds_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    ipid_expr = "CASE WHEN id % 480 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(480_000).selectExpr(f"{ipid_expr} AS ipid", "'2020-06-01' AS dt")
    (heavy_hitter,) = sketches.heavy_hitters(df, ["ipid"]).collect()
    assert (
        heavy_hitter.field_value == "heavy" and abs(heavy_hitter.est_rows - 1000) <= 480
    )


def test_pair_support_is_exact_for_small_table(spark, folder):
    statement = f"""
        WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes("SELECT 0, d || ipid, tagid, 1 FROM seen")}
        SELECT tag_a, tag_b, support FROM metrics WHERE support > 0.01"""
    estimates = association.approx_pair_support(spark, folder)
    assert rows_of(estimates) == rows_of(run_sql(folder, statement))


def test_pair_support_is_exact_for_large_table(spark, output):
    """An address has tag p if p divides its ID, so a pair of primes p, q has support 1 / (p * q)."""
    df = (
        spark.range(900_000)
        .withColumn("p", explode(lit([2, 3, 37, 71])))
        .selectExpr("string(id) AS ipid", "if(id % p = 0, string(p), 'x') AS tagid")
        .withColumns({"dt": lit("2020-06-01"), "tagweight": lit("1")})
    )
    df.write.parquet(f"{output}/profile_tag_ip.parquet")
    estimates = rows_of(association.approx_pair_support(spark, output))
    prime_pair_support = {(a, b): support for a, b, support in estimates if a != "x"}
    assert prime_pair_support == {
        ("3", "2"): 150_000 / 900_000,
        ("37", "2"): 12_163 / 900_000,
    }
