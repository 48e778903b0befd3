"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

from tagloom import cli
from tagloom.plans import association_sql, scoring_sql, streams_sql, tags_sql
from tagloom.sinks.search_cluster import HttpSettings, SearchCluster
from tests.support import assert_matches_sql

PARSER = cli.build_parser()


@pytest.fixture
def arguments(awkward_dir, output):
    paths = {
        "DATA": awkward_dir,
        "TAGS": f"{awkward_dir}/profile_tag_ip.parquet",
        "OUT": output,
    }
    return lambda command: [arg.format(**paths) for arg in command.split()]


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        pytest.param(
            "score --tags {TAGS} --output {OUT} --run-date 2020-06-07 --address-filter legacy",
            scoring_sql.IP_SCORES_LEGACY,
            id="score",
        ),
        pytest.param(
            "score-period --tags {TAGS} --output {OUT} "
            "--first-day 2020-06-01 --last-day 2020-06-07",
            scoring_sql.IP_SCORES_RANGE,
            id="score-period",
        ),
        pytest.param(
            "rules --tags {TAGS} --output {OUT} --run-date 2020-06-01 --counting rows",
            association_sql.TAG_ASSOCIATION_RULES_ROWS,
            id="rules",
        ),
        pytest.param(
            "daily --tags {TAGS} --output {OUT} --destination {OUT}/index --run-date 2020-06-07",
            scoring_sql.DAILY_RUN,
            id="daily",
        ),
        pytest.param(
            "stream scores --source {TAGS} --output {OUT} --final",
            streams_sql.STREAM_IP_SCORES,
            id="stream",
        ),
        pytest.param(
            "query address_classes --data-dir {DATA} --save {OUT}",
            tags_sql.ADDRESS_CLASSES,
            id="query",
        ),
    ],
)
def test_command_results_match_reference_sql(
    spark, awkward_dir, arguments, command, statement
):
    result = cli.run(spark, PARSER.parse_args(arguments(command)))
    assert_matches_sql(result.drop("tag_points"), awkward_dir, statement)


@pytest.mark.parametrize(
    "command", [*cli.JOBS, *(f"stream {job}" for job in cli.STREAMS), "query"]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        PARSER.parse_args([*command.split(), "--help"])
    assert exc_info.value.code == 0 and "usage: tagloom" in capsys.readouterr().out


def test_http_options_are_passed_to_search_cluster(
    spark, arguments, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        SearchCluster, "send", lambda cluster, requests: cluster.settings
    )
    # The host and token are dummy values.
    (tmp_path / "secret").write_text("--header\nAuthorization: Bearer a:b\n")
    command = (
        "publish-one-by-one --tags {TAGS} --destination https://search.example "
        f"--max-connections 3 --read-timeout 2.5 @{tmp_path}/secret"
    )
    assert cli.run(spark, PARSER.parse_args(arguments(command))) == HttpSettings(
        "https://search.example", 3, 10, 2.5, headers={"Authorization": "Bearer a:b"}
    )


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main("score --tags t --output o --run-date 2020-02-30".split())
    assert "not a real yyyy-MM-dd date" in capsys.readouterr().err


def test_missing_table_exits_with_error_and_no_traceback(output):
    command = [
        sys.executable,
        "-m",
        "tagloom",
        "rules",
        "--tags",
        "app.absent",
        "--output",
        output,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "tagloom: the table app.absent does not exist" in result.stderr
    assert "Traceback" not in result.stderr
