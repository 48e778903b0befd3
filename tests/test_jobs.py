"""Tests for batch jobs under interruptions, reruns, out-of-order input and task failures."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, lit

from tagloom.jobs import association, daily, scoring, upkeep
from tagloom.operators.association import Thresholds
from tagloom.operators.scoring import Eligibility
from tagloom.operators.slices import count_rows_per_day
from tagloom.plans import association_sql, scoring_sql
from tagloom.sinks.folder_index import FolderIndex
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.sources.tables import InputTables, read_table
from tests.support import (
    FIVE_TOKENS,
    assert_matches_sql,
    assert_rows_equal,
    read_current_lines,
    make_df,
    rows_of,
    stop_before_finishing,
    make_tag_rows,
)

DAY = "2020-06-07"


@pytest.fixture(scope="module")
def tags(spark, awkward_dir):
    return InputTables(spark, awkward_dir).tags()


def read_output_lines(spark, path):
    return read_current_lines(OutputTable.open(spark, path))


def test_scores_are_written_as_json_lines_and_overwritten_on_rerun(
    spark, tags, scorecard, output
):
    scoring.score_day(tags, scorecard, output, DAY)
    corrected = make_df(spark, make_tag_rows("203.0.113.1", FIVE_TOKENS), schemas.TAGS)
    scoring.score_day(corrected, scorecard, output, DAY)
    (record,) = map(json.loads, read_output_lines(spark, output))
    assert (record["ip"], record["score"], record["tag_time"]) == (
        "203.0.113.1",
        38,
        DAY,
    )
    assert record["tag_points"][0] == {"tag": "A10U009_001", "points": 10}


def test_invalid_address_fails_job_only_with_fail_on_invalid(spark, scorecard, output):
    rows = (
        make_tag_rows("203.0.113.1", FIVE_TOKENS)
        + make_tag_rows("host", ["T"])
        + make_tag_rows("x", ["T"], "junk")
    )
    tags = make_df(spark, rows, schemas.TAGS)
    with pytest.raises(Exception, match="not an IPv4 address: host"):
        scoring.score_day(tags, scorecard, output, DAY, fail_on_invalid=True)
    assert OutputTable.open(spark, output).partitions() == []
    assert scoring.score_day(tags, scorecard, output, DAY).count() == 1
    valid = tags.filter("ipid != 'host'")
    assert (
        scoring.score_day(valid, scorecard, output, DAY, fail_on_invalid=True).count()
        == 1
    )


def test_score_backfill_resumes_and_reprocesses_selected_days(
    spark, tags, scorecard, awkward_dir, output, monkeypatch
):
    five_day_row_count = sum(
        n_rows for _, n_rows in sorted(count_rows_per_day(tags).items())[:5]
    )
    with stop_before_finishing(monkeypatch, output, after=1):
        scoring.backfill_scores(
            tags, scorecard, output, rows_per_step=five_day_row_count
        )
    partial_table = OutputTable.open(spark, output)
    assert len(partial_table.partitions()) == 5

    backfilled = scoring.backfill_scores(tags, scorecard, output)
    assert_matches_sql(backfilled, awkward_dir, scoring_sql.IP_SCORES_BACKFILL)
    assert (
        OutputTable.open(spark, output).folders(partial_table.partitions())
        == partial_table.folders()
    )

    corrected = tags.filter("ipid LIKE '240.%'")
    reprocessed = scoring.backfill_scores(corrected, scorecard, output, redo=[DAY])
    assert_rows_equal(
        reprocessed,
        rows_of(backfilled.filter(f"tag_time != '{DAY}' OR ip LIKE '240.%'")),
    )


def test_rule_backfill_resumes(tags, awkward_dir, output, monkeypatch):
    with stop_before_finishing(monkeypatch, output, after=1):
        association.backfill_rules(tags, output, rows_per_step=2500)
    rules = association.backfill_rules(tags, output)
    assert_matches_sql(rules, awkward_dir, association_sql.DAILY_ASSOCIATION_RULES)


def test_daily_job_reruns_only_incomplete_steps(
    spark, tags, scorecard, awkward_dir, output, monkeypatch
):
    def run():
        return daily.run_day(
            tags, scorecard, output, FolderIndex(spark, f"{output}/index"), DAY
        )

    for table in ("rules", "deliveries"):
        with stop_before_finishing(monkeypatch, table):
            run()
    for _ in range(2):
        assert_matches_sql(run(), awkward_dir, scoring_sql.DAILY_RUN)
    for table in ("scores", "rules", "deliveries"):
        assert OutputTable.open(spark, f"{output}/{table}").version == 1
    index = FolderIndex(spark, f"{output}/index")
    assert index.contents().count() == len(read_output_lines(spark, f"{output}/scores"))


def test_changed_destination_or_settings_trigger_rerun(spark, tags, scorecard, output):
    def run(index_name, **settings):
        index = FolderIndex(spark, f"{output}/{index_name}")
        counts = dict(
            daily.run_day(tags, scorecard, output, index, DAY, **settings).collect()
        )
        assert counts["documents"] == counts["scores"] == index.contents().count()
        return counts

    baseline = run("dry-run")
    assert run("real") == baseline
    relaxed = run(
        "real", eligibility=Eligibility(min_tokens=1), thresholds=Thresholds(0, 0)
    )
    assert (
        relaxed["scores"] > baseline["scores"] and relaxed["rules"] > baseline["rules"]
    )


def test_changed_scorecard_triggers_rescore_and_republish(spark, scorecard, output):
    tags = make_df(spark, make_tag_rows("203.0.113.1", FIVE_TOKENS), schemas.TAGS)
    index = FolderIndex(spark, f"{output}/index")
    doubled = scorecard.withColumn("points", col("points") * 2)
    for scorecard_df in (scorecard, doubled, doubled.orderBy(desc("tagid"))):
        daily.run_day(tags, scorecard_df, output, index, DAY)
    assert [
        json.loads(line)["score"]
        for line in read_output_lines(spark, f"{output}/scores")
    ] == [76]
    for table, version in {"scores": 2, "rules": 1, "deliveries": 2}.items():
        assert OutputTable.open(spark, f"{output}/{table}").version == version


def test_scores_are_stored_separately_per_period(spark, scorecard, output):
    tags = make_df(spark, make_tag_rows("203.0.113.1", FIVE_TOKENS), schemas.TAGS)
    for first_day in ("2020-06-01", "2020-06-05", "2020-06-01"):
        scoring.score_period(tags, scorecard, output, first_day, DAY)
    stored = OutputTable.open(spark, output).read().select("period", "score")
    assert_rows_equal(stored, [(f"2020-06-01_{DAY}", 38), (f"2020-06-05_{DAY}", 38)])


def test_recomputed_scores_are_republished(spark, tags, scorecard, output, monkeypatch):
    index = FolderIndex(spark, f"{output}/index")
    daily.run_day(tags.filter("ipid LIKE '240.%'"), scorecard, output, index, DAY)
    with stop_before_finishing(monkeypatch, "rules"):
        daily.run_day(tags, scorecard, output, index, DAY, start_over=True)
    counts = dict(daily.run_day(tags, scorecard, output, index, DAY).collect())
    assert counts["documents"] == counts["scores"] == index.contents().count()


def test_merge_tag_load_is_resumable_and_idempotent(
    spark, scorecard, awkward_dir, output, monkeypatch
):
    feed = InputTables(spark, awkward_dir).tag_feed()
    is_early = col("loaded_at") < lit(DAY).cast("timestamp_ntz")
    scoring.merge_tag_load(feed.filter(is_early), scorecard, output)
    with stop_before_finishing(monkeypatch, "results"):
        scoring.merge_tag_load(feed.filter(~is_early), scorecard, output)
    merged = scoring.merge_tag_load(feed.filter(~is_early), scorecard, output)
    assert_matches_sql(merged, awkward_dir, scoring_sql.LATE_ROW_RESCORE)
    rerun = scoring.merge_tag_load(feed, scorecard, output)
    assert_rows_equal(
        rerun,
        [(*row[:2], row.score, row.score, "unchanged") for row in merged.collect()],
    )


def test_latest_score_upsert_handles_out_of_order_days(
    spark, tags, scorecard, awkward_dir, output, monkeypatch
):
    latest_scores = scoring.merge_latest_scores(
        tags.filter("dt >= '2020-06-05'"), scorecard, output
    )
    with stop_before_finishing(monkeypatch, "current"):
        scoring.merge_latest_scores(tags, scorecard, output)
    assert_rows_equal(
        OutputTable.open(spark, f"{output}/current").read().drop("bucket"),
        rows_of(latest_scores),
    )
    scoring.merge_latest_scores(tags.filter("dt < '2020-06-01'"), scorecard, output)
    overlapping = tags.filter("dt BETWEEN '2020-05-30' AND '2020-06-06'")
    current = scoring.merge_latest_scores(overlapping, scorecard, output)
    assert_matches_sql(current, awkward_dir, scoring_sql.LATEST_SCORE_UPSERT)


def test_validation_accepts_or_quarantines_every_tag_row(spark, awkward_dir, output):
    feed = InputTables(spark, awkward_dir).tag_feed()
    quarantined = upkeep.validate_tags(feed, output)
    clean = read_table(spark, f"{output}/clean", schemas.TAG_FEED)
    assert_rows_equal(clean.union(quarantined.drop("reason")), rows_of(feed))
    report = OutputTable.open(spark, f"{output}/report").read()
    assert_rows_equal(report, rows_of(quarantined.groupBy("reason").count()))


def test_validation_accepts_or_quarantines_every_distinct_record(
    spark, awkward_dir, output
):
    records = InputTables(spark, awkward_dir).index_records()
    upkeep.validate_records(records, output)
    accepted, quarantined = (
        read_table(spark, f"{output}/{name}", schemas.INDEX_RECORDS)
        for name in ("accepted", "quarantine")
    )
    assert_rows_equal(accepted.union(quarantined), rows_of(records.distinct()))


def test_task_retries_do_not_affect_output(spark, tags, scorecard, awkward_dir, output):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    flaky_tags = tags.mapInArrow(fail_on_first_attempt, tags.schema)
    assert_rows_equal(
        OutputTable(spark, f"{output}/copy").replace(flaky_tags), rows_of(tags)
    )
    counts = daily.run_day(
        flaky_tags, scorecard, output, FolderIndex(spark, f"{output}/index"), DAY
    )
    assert_matches_sql(counts, awkward_dir, scoring_sql.DAILY_RUN)
