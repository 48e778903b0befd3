"""Score tagged IP addresses, mine tag associations and feed a search index, on Spark.

Tables are Parquet paths or catalog names. Run a command with --help to see its options.
An argument @FILE reads more arguments from a file, one per line, which suits secret headers.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.addresses import ADDRESS_FILTERS
from tagloom.functions.days import checked_day
from tagloom.jobs import (
    association,
    daily,
    exports,
    learning,
    publishing,
    scoring,
    upkeep,
)
from tagloom.operators.association import COUNTING_MODES, Thresholds
from tagloom.operators.scoring import Eligibility
from tagloom.plans.registry import named_queries
from tagloom.scratch import clear_scratch
from tagloom.session import build_session
from tagloom.sinks.index_requests import DeliveryError
from tagloom.sinks.search_cluster import HttpSettings
from tagloom.sources import catalog, schemas
from tagloom.sources.scorecard import default_scorecard
from tagloom.sources.tables import read_table
from tagloom.streaming import feed, index_copy, rules, scores
from tagloom.streaming.job import FILES_PER_BATCH, StreamJob

JOBS = {
    "daily": daily.run_day,
    "score": scoring.score_day,
    "score-period": scoring.score_period,
    "score-documents": scoring.write_score_documents,
    "backfill-scores": scoring.backfill_scores,
    "merge-tags": scoring.merge_tag_load,
    "merge-latest": scoring.merge_latest_scores,
    "blocklist": exports.write_blocklist,
    "score-notes": exports.write_scored_notes,
    "rules": association.mine_day,
    "backfill-rules": association.backfill_rules,
    "publish": publishing.publish_day,
    "publish-one-by-one": publishing.publish_day_one_by_one,
    "index-delta": publishing.write_index_delta,
    "load-index": publishing.load_index,
    "index-one-by-one": publishing.index_one_by_one,
    "bulk-files": publishing.write_bulk_actions,
    "validate-tags": upkeep.validate_tags,
    "validate-records": upkeep.validate_records,
    "compact-tags": upkeep.compact_tags,
    "tag-history": upkeep.write_tag_history,
    "reach-summaries": upkeep.write_reach_summaries,
    "reach": upkeep.estimate_reach,
    "learn-scorecard": learning.write_learned_scorecard,
    "train-classifier": learning.train_address_classifier,
    "classify": learning.classify_addresses,
    "cluster": learning.cluster_day,
    "forecast": learning.forecast_new_tags,
    "embed-tags": learning.write_tag_embeddings,
    "nearest-tags": learning.find_nearest_tags,
    "browse": catalog.browse_catalog,
    "store-tags": catalog.store_tag_table,
    "register": catalog.register_output,
    "folders": upkeep.list_output_folders,
}

STREAMS = {
    "scores": scores.IncrementalScores,
    "alerts": scores.ScoreAlerts,
    "closed-days": scores.ClosedDayPublisher,
    "distinct-tags": feed.TagDeduplicator,
    "hourly-counts": feed.HourlyTagCounts,
    "sessions": feed.AddressSessions,
    "rules": rules.IncrementalRules,
    "index-copy": index_copy.IndexCopy,
}

# CLI options are derived from function parameters. Parameters with these names are input tables.
_TABLE_SCHEMAS = {
    "tags": schemas.TAGS,
    "tag_feed": schemas.TAG_FEED,
    "entity_tags": schemas.ENTITY_TAGS,
    "scorecard": schemas.SCORECARD,
    "records": schemas.INDEX_RECORDS,
    "verdicts": schemas.VERDICTS,
    "address_ranges": schemas.ADDRESS_RANGES,
}

_CLIENT_SETTINGS = {
    "max_connections": "connections of each sending task",
    "connect_timeout": "seconds to wait for a connection",
    "read_timeout": "seconds to wait for an answer",
}


def _parse_day(text: str) -> str:
    try:
        return checked_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_header(text: str) -> tuple[str, str]:
    name, colon, value = text.partition(":")
    if not colon:
        raise argparse.ArgumentTypeError("a header has the form 'Name: value'")
    return name.strip(), value.strip()


_OPTIONS = {
    "tags": {"help": "table of ipid, tagid, tagweight and dt"},
    "tag_feed": {"help": "tag table that also has loaded_at"},
    "entity_tags": {"help": "table of ipid and tagid"},
    "scorecard": {
        "help": "table of tagid and points (default: built in)",
        "required": False,
    },
    "records": {"help": "table of record_id, doc_id, doc and updated_at"},
    "verdicts": {"help": "table of verdict_id, ipid, malicious and decided_at"},
    "address_ranges": {
        "help": "table of range_id, first_addr, last_addr, holder and is_excluded"
    },
    "data_dir": {"help": "folder that holds the standard tables as <name>.parquet"},
    "output": {"help": "folder for the job's tables; a rerun continues there"},
    "destination": {
        "help": "URL of a search cluster, or a folder that stands in for one"
    },
    "doc_type": {"help": "document type; empty for services that have none"},
    "run_date": {"type": _parse_day, "help": "yyyy-MM-dd (default: today)"},
    "day": {"type": _parse_day},
    "first_day": {"type": _parse_day},
    "last_day": {"type": _parse_day},
    "redo": {
        "type": _parse_day,
        "nargs": "+",
        "help": "finished days to compute again",
    },
    "counting": {
        "choices": COUNTING_MODES,
        "help": "'rows' makes repeated rows weigh more",
    },
    "fail_on_invalid": {"help": "fail on a malformed address instead of dropping it"},
    "note": {"help": "a text to record with the day's scores"},
    "start_over": {"help": "redo the day's finished outputs too"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all batch jobs, ``stream`` jobs and predefined queries."""
    parser = argparse.ArgumentParser(
        prog="tagloom", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--hive", action="store_true", help="look tables up in the Hive metastore"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)

    stream_parser = subparsers.add_parser(
        "stream", help="Run a job on files as they arrive."
    )
    stream_subparsers = stream_parser.add_subparsers(metavar="job", required=True)
    for name, job in STREAMS.items():
        command = _add_command(stream_subparsers, name, job)
        command.add_argument(
            "--source", required=True, help="folder where Parquet files arrive"
        )
        command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        mode = command.add_mutually_exclusive_group()
        mode.add_argument(
            "--interval", help="keep running and look this often, such as '1 hour'"
        )
        mode.add_argument(
            "--final", action="store_true", help="no more files will ever arrive"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="name", required=True)
    for name, plan in named_queries().items():
        command = _add_command(query_subparsers, name, plan)
        command.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    parameters = inspect.signature(args.target).parameters
    result = args.target(
        **{name: _resolve_argument(spark, args, name) for name in parameters}
    )
    if isinstance(result, StreamJob):
        return _run_stream(result, args)
    if getattr(args, "save", None):
        result.write.parquet(args.save)
        return spark.read.parquet(args.save)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new session and preview its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    spark = build_session(hive=args.hive)
    try:
        run(spark, args).show(truncate=120)
    except (ValueError, FileNotFoundError, DeliveryError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    finally:
        clear_scratch()
        spark.stop()


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(target).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(target=target)
    for parameter in inspect.signature(target).parameters.values():
        if parameter.name != "spark":
            _add_options(command, parameter.name, parameter.default)
    return command


def _add_options(command: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, Thresholds):
        command.add_argument("--min-support", type=float, default=default.min_support)
        command.add_argument(
            "--min-confidence", type=float, default=default.min_confidence
        )
        command.add_argument("--min-count", type=int, default=default.min_count)
        return
    if isinstance(default, Eligibility):
        command.add_argument("--min-tokens", type=int, default=default.min_tokens)
        command.add_argument(
            "--address-filter",
            choices=ADDRESS_FILTERS,
            default="private",
            help="leave out all private blocks, or as 'legacy' only the inside of 10.0.0.0/8",
        )
        return
    if name == "destination":
        _add_client_options(command)
    if default is inspect.Parameter.empty:
        inferred = {"required": True}
    elif default is False:
        inferred = {"action": "store_true"}
    elif default is None:
        inferred = {}
    else:
        inferred = {
            "default": default,
            "type": type(default),
            "help": "default: %(default)s",
        }
    command.add_argument(
        f"--{name.replace('_', '-')}", **{**inferred, **_OPTIONS.get(name, {})}
    )


def _add_client_options(command: argparse.ArgumentParser) -> None:
    client_group = command.add_argument_group("search client")
    client_group.add_argument(
        "--max-clients", type=int, help="tasks that may send at the same time"
    )
    for name, description in _CLIENT_SETTINGS.items():
        default = getattr(HttpSettings, name)
        option = f"--{name.replace('_', '-')}"
        help_text = f"{description} (default: {default})"
        client_group.add_argument(
            option, type=type(default), default=default, help=help_text
        )
    client_group.add_argument(
        "--header",
        type=_parse_header,
        action="append",
        help="'Name: value', sent with every request",
    )


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    if name == "spark":
        return spark
    if name == "thresholds":
        return Thresholds(args.min_support, args.min_confidence, args.min_count)
    if name == "eligibility":
        return Eligibility(args.min_tokens, ADDRESS_FILTERS[args.address_filter])
    value = getattr(args, name)
    if name == "destination":
        settings = {setting: getattr(args, setting) for setting in _CLIENT_SETTINGS}
        settings["headers"] = dict(args.header or [])
        return publishing.open_destination(spark, value, args.max_clients, **settings)
    if name == "scorecard" and value is None:
        return default_scorecard(spark)
    return (
        read_table(spark, value, _TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else value
    )


def _run_stream(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    if args.interval:
        job.start(args.source, args.files_per_batch, args.interval).awaitTermination()
        return job.result()
    run_job = job.run_to_end if args.final else job.catch_up
    return run_job(args.source, args.files_per_batch)
