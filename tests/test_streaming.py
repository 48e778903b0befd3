"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import json
import os
import shutil
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagloom import scratch
from tagloom.operators.association import Thresholds
from tagloom.plans import streams_sql as sql
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.streaming.feed import AddressSessions, TagDeduplicator, HourlyTagCounts
from tagloom.streaming.index_copy import IndexCopy
from tagloom.streaming.rules import IncrementalRules
from tagloom.streaming.scores import ClosedDayPublisher, IncrementalScores, ScoreAlerts
from tests.sample_tables import SCHEMAS, generate_edge_case_tables
from tests.support import (
    FIVE_TOKENS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    read_current_lines,
    make_df,
    session_settings,
    measure_shuffle_bytes,
    stop_before_finishing,
    make_tag_rows,
)

ADDRESS = "203.0.113.1"
NOON = datetime(2020, 6, 7, 12)
SCORING_JOBS = (IncrementalScores, ScoreAlerts, ClosedDayPublisher)

# Job class -> (source table, reference SQL, table at which to inject a mid-batch failure).
JOBS = {
    IncrementalScores: ("profile_tag_ip", sql.STREAM_IP_SCORES, "results"),
    ScoreAlerts: ("profile_tag_ip", sql.STREAM_SCORE_ALERTS, "results"),
    ClosedDayPublisher: ("profile_tag_ip", sql.STREAM_CLOSED_DAY_PUBLISH, "bulk"),
    TagDeduplicator: ("profile_tag_ip", sql.STREAM_TAG_DEDUP, "tags"),
    HourlyTagCounts: ("profile_tag_ip", sql.STREAM_TAG_WINDOWS, "results"),
    AddressSessions: ("profile_tag_ip", sql.STREAM_ADDRESS_SESSIONS, "sessions"),
    IncrementalRules: ("entity_tags", sql.STREAM_ASSOCIATION_RULES, "rules"),
    IndexCopy: ("index_records", sql.STREAM_INDEX_UPSERTS, "documents"),
}


class StreamSourceFolder:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, source_dir):
        self.path, self._n_files = str(source_dir), 0
        source_dir.mkdir()

    def add(self, rows, schema=schemas.TAG_FEED, written_at=NOON):
        self._n_files += 1
        staging_file = Path(self.path, "_draft")
        pq.write_table(make_arrow_table(rows, schema), staging_file)
        os.utime(staging_file, (written_at.timestamp() + self._n_files,) * 2)
        staging_file.rename(f"{self.path}/{self._n_files}.parquet")
        return self.path


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceFolder(tmp_path / "inbox")


def make_feed_rows(tokens, minutes=0, day="2020-06-07"):
    return [
        (*row, NOON + timedelta(minutes=minutes))
        for row in make_tag_rows(ADDRESS, tokens, day)
    ]


@pytest.mark.parametrize("kind", JOBS)
def test_out_of_order_batches_match_sql_after_restart(
    spark, scorecard, awkward_dir, inbox, output, monkeypatch, kind
):
    source, reference_sql, failing_table = JOBS[kind]
    rows = generate_edge_case_tables()[source]
    extra_args = [scorecard] if kind in SCORING_JOBS else []
    midpoint = len(rows) // 2
    for batch in (rows[:midpoint], rows[midpoint:-20], rows[-20:]):
        inbox.add(batch, SCHEMAS[source])
    with stop_before_finishing(monkeypatch, failing_table, after=1):
        kind(spark, output, *extra_args).run_to_end(inbox.path, files_per_batch=1)
    result_df = kind(spark, output, *extra_args).run_to_end(
        inbox.path, files_per_batch=1
    )
    assert_matches_sql(result_df, awkward_dir, reference_sql)


@pytest.mark.parametrize("kind", [IncrementalScores, HourlyTagCounts, AddressSessions])
def test_in_order_batches_do_not_rewrite_old_partitions(
    spark, scorecard, awkward_dir, inbox, output, as_if_large, kind
):
    rows = sorted(
        generate_edge_case_tables()["profile_tag_ip"], key=lambda row: row[-1]
    )
    job = kind(spark, output, *([scorecard] if kind in SCORING_JOBS else []))
    job.catch_up(inbox.add(rows[:-800]))
    old_partition_dirs = job.table.folders(["2020-05-27"])
    assert_matches_sql(job.catch_up(inbox.add(rows[-800:])), awkward_dir, JOBS[kind][1])
    assert (
        old_partition_dirs and job.table.folders(["2020-05-27"]) == old_partition_dirs
    )


@pytest.mark.parametrize("kind", JOBS)
def test_empty_source_returns_empty_result(spark, scorecard, inbox, output, kind):
    extra_args = [scorecard] if kind in SCORING_JOBS else []
    assert kind(spark, output, *extra_args).run_to_end(inbox.path).isEmpty()


@pytest.mark.parametrize("kind", JOBS)
def test_rejects_resuming_with_different_checkpoint(
    spark, scorecard, inbox, output, kind
):
    source = JOBS[kind][0]
    extra_args = [scorecard] if kind in SCORING_JOBS else []
    kind(spark, output, *extra_args).catch_up(
        inbox.add(generate_edge_case_tables()[source][:5], SCHEMAS[source])
    )
    shutil.copytree(
        output, f"{output}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="belong to another checkpoint"):
        kind(spark, f"{output}-copy", *extra_args).catch_up(inbox.path)


def test_upserts_store_one_row_per_document(spark, inbox, output):
    for record_id in (2, 3, 1):
        record = (record_id, "id", f"v{record_id}", NOON + timedelta(record_id))
        IndexCopy(spark, output).catch_up(inbox.add([record], schemas.INDEX_RECORDS))
    documents_df = OutputTable.open(spark, f"{output}/documents").read()
    assert_rows_equal(
        documents_df.select("doc_id", "doc", "n_versions"), [("id", "v3", 3)]
    )


def test_processes_files_regardless_of_modification_time(
    spark, scorecard, inbox, output
):
    query = IncrementalScores(spark, output, scorecard).start(
        inbox.path, interval="0 seconds"
    )
    try:
        for tokens, written_at in (
            (FIVE_TOKENS[:4], NOON),
            (FIVE_TOKENS[4:], NOON - timedelta(days=400)),
        ):
            inbox.add(make_feed_rows(tokens), written_at=written_at)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        IncrementalScores(spark, output, scorecard).result(),
        [(ADDRESS, "2020-06-07", 38, 5)],
    )


def test_late_row_merges_sessions_across_midnight(spark, inbox, output):
    job = AddressSessions(spark, output)
    assert (
        job.catch_up(
            inbox.add(make_feed_rows(["a"], 680) + make_feed_rows(["a", "b"], 740))
        ).count()
        == 2
    )
    merged_df = job.catch_up(inbox.add(make_feed_rows(["b"], 710)))
    session_bounds = [NOON + timedelta(minutes=minutes) for minutes in (680, 740)]
    assert_rows_equal(merged_df, [(ADDRESS, *session_bounds, 4, 2)])


def test_sessions_match_sql_with_skewed_addresses(
    spark, awkward_dir, inbox, output, monkeypatch
):
    rows = generate_edge_case_tables()["profile_tag_ip"]
    job = AddressSessions(spark, output)
    row_counts = sorted(Counter(row[0] for row in rows).values())
    monkeypatch.setattr("tagloom.algorithms.load.HEAVY_KEY_ROWS", row_counts[-10] // 2)
    job.catch_up(inbox.add(rows[::2]))
    result_df = job.catch_up(inbox.add(rows[1::2]))
    assert_matches_sql(result_df, awkward_dir, sql.STREAM_ADDRESS_SESSIONS)


def test_sessionization_shuffles_less_than_two_full_repartitions(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    timestamps = [
        NOON + timedelta(seconds=n, microseconds=n * n % 999_983) for n in range(40_000)
    ]
    rows = [
        (f"a{n % 997}", f"t{n % 499}", "1", "2020-06-07", ts)
        for n, ts in enumerate(timestamps)
    ]
    job = AddressSessions(spark, output)
    spans_df = job.prepare(spark.read.parquet(inbox.add(rows)))
    _, baseline_bytes = measure_shuffle_bytes(
        spark, spans_df.repartition("ipid").toArrow
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sessions_df, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: job.catch_up(inbox.path)
        )
    assert sessions_df.count() == 997
    assert shuffle_bytes < 2 * baseline_bytes


def test_late_rows_update_or_retract_alert(spark, inbox, output):
    job = ScoreAlerts(
        spark, output, make_df(spark, [("up", 12), ("down", -50)], schemas.SCORECARD)
    )
    rising_score_rows = [
        row for n in range(5) for row in make_feed_rows([f"up:{n}"], n)
    ]
    alert_key = (ADDRESS, "2020-06-07")
    assert_rows_equal(
        job.catch_up(inbox.add(rising_score_rows)),
        [(*alert_key, NOON + timedelta(minutes=4), 60)],
    )
    updated_df = job.catch_up(inbox.add(make_feed_rows(["up:4", "up:5"], 2)))
    assert_rows_equal(updated_df, [(*alert_key, NOON + timedelta(minutes=2), 60)])
    assert_rows_equal(job.catch_up(inbox.add(make_feed_rows(["down"], 1))), [])


def test_publishes_day_when_grace_period_ends(spark, scorecard, inbox, output):
    job = ClosedDayPublisher(spark, output, scorecard)
    deadline_minutes = 36 * 60

    def read_published_scores():
        return [
            json.loads(doc)["sorce"] for doc in read_current_lines(job.bulk_files)[1::2]
        ]

    job.catch_up(inbox.add(make_feed_rows(FIVE_TOKENS, deadline_minutes - 1)))
    assert read_published_scores() == []
    late_rows = make_feed_rows(["A11U002_001"], deadline_minutes)
    job.catch_up(inbox.add(late_rows))
    assert read_published_scores() == [38]
    job.catch_up(inbox.add(make_feed_rows(["A11U004_001"])))
    assert read_published_scores() == [39]
    assert_rows_equal(job.late.read(), late_rows)


def test_rule_is_removed_and_restored_as_support_changes(spark, inbox, output):
    job = IncrementalRules(spark, output, Thresholds(min_support=0.3))

    def process_batch(entity_tags):
        return job.catch_up(inbox.add(entity_tags, schemas.ENTITY_TAGS))

    assert_rows_equal(
        process_batch([("a", "x"), ("a", "y")]), [("y", "x", 1.0, 1.0, 1.0)]
    )
    assert_rows_equal(
        process_batch([("b", "x"), *((f"other{n}", "z") for n in range(5))]), []
    )
    restored_df = process_batch([("a", "x"), ("b", "y"), ("c", "x"), ("c", "y")])
    assert_rows_equal(restored_df, [("y", "x", 3 / 8, 1.0, 1.0)])
