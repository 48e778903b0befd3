"""Tests for blocklists, scored notes and verdict replay against hand-computed results."""

import random
from datetime import datetime
from ipaddress import IPv4Address, collapse_addresses

import pytest

from tagloom.jobs import exports
from tagloom.operators.ranges import collapse_to_cidr_blocks
from tagloom.operators.score_lookups import replay_scores
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tests.support import (
    FIVE_TOKENS,
    assert_rows_equal,
    read_current_lines,
    make_df,
    make_tag_rows,
)

ADDRESS = "203.0.113.1"


def test_addresses_collapse_to_minimal_cidr_blocks(spark):
    rng = random.Random(0)
    ip_longs = {0, 2**32 - 2, 2**32 - 1, *rng.sample(range(1000, 1600), 450)}
    ip_longs.update(range(2**24 - 700, 2**24 + 140_000))
    addresses = make_df(spark, zip(ip_longs, ip_longs), "ip_long long, top long")
    expected = [
        (str(block), block.num_addresses, int(block.broadcast_address))
        for block in collapse_addresses(map(IPv4Address, ip_longs))
    ]
    assert_rows_equal(collapse_to_cidr_blocks(addresses, "top"), expected)


def test_blocklist_omits_excluded_ranges_and_overwrites_output(
    spark, scorecard, output
):
    rows = [
        row
        for octet in ("4", "05", "5", "6", "7")
        for row in make_tag_rows(f"240.0.0.{octet}", FIVE_TOKENS)
    ]
    tags = make_df(spark, rows, schemas.TAGS)
    excluded_ip = int(IPv4Address("240.0.0.7"))

    def export_blocklist(is_excluded, min_score=38):
        ranges = make_df(
            spark,
            [(1, excluded_ip, excluded_ip, None, is_excluded)],
            schemas.ADDRESS_RANGES,
        )
        date_range = "2020-06-01", "2020-06-07"
        exports.write_blocklist(tags, scorecard, ranges, output, *date_range, min_score)
        return sorted(read_current_lines(OutputTable.open(spark, output)))

    assert export_blocklist(False) == ["240.0.0.4/30"]
    assert export_blocklist(True) == ["240.0.0.4/31", "240.0.0.6/32"]
    with pytest.raises(ValueError, match="threshold"):
        export_blocklist(True, min_score=0)


def test_notes_get_latest_score_as_of_their_date(spark, scorecard, output):
    rows = make_tag_rows(ADDRESS, FIVE_TOKENS, "2020-06-02") + make_tag_rows(
        ADDRESS, [*FIVE_TOKENS, "A11U004_001"]
    )
    scores = {
        "2020-06-01": (None, None),
        "2020-06-02": ("2020-06-02", 38),
        "2020-06-06": ("2020-06-02", 38),
        "2021-01-01": ("2020-06-07", 39),
        "2020-06-31": (None, None),
    }
    docs = [f'{{"ip":1,"\\u0069p":"{ADDRESS}","seen_on":"{day}"}}' for day in scores]
    docs += ['{"ip":7,"Seen_on":"2020-06-07"}', "[1]", None]
    record_rows = [
        (record_id, None, doc, datetime(2020, 6, 8))
        for record_id, doc in enumerate(docs)
    ]
    records = make_df(spark, record_rows * 2, schemas.INDEX_RECORDS)
    tags = make_df(spark, rows, schemas.TAGS)

    expected = [
        (n, ADDRESS, day, docs[n], *scores[day]) for n, day in enumerate(scores)
    ]
    notes = exports.write_scored_notes(records, tags, scorecard, output)
    assert_rows_equal(notes, [*expected, (5, None, None, docs[5], None, None)])
    assert_rows_equal(
        OutputTable.open(spark, f"{output}/set_aside").read(), [(6, "[1]"), (7, None)]
    )


def test_replay_uses_only_rows_loaded_by_verdict_time(spark, scorecard):
    def make_feed_rows(tokens, day, hour):
        return [
            (*row, datetime(2020, 6, 8, hour))
            for row in make_tag_rows(ADDRESS, tokens, day)
        ]

    rows = make_feed_rows(FIVE_TOKENS, "2020-06-06", 1) + make_feed_rows(
        ["A11U004_001"], "2020-06-06", 9
    )
    rows += make_feed_rows(FIVE_TOKENS[:4], "2020-06-07", 2) + make_feed_rows(
        FIVE_TOKENS, "2020-06-07", 5
    )
    verdict_rows = [
        (hour, ADDRESS, True, datetime(2020, 6, 8, hour)) for hour in (0, 1, 4, 5)
    ]
    verdicts = make_df(spark, verdict_rows, schemas.VERDICTS)
    replayed = replay_scores(
        verdicts, make_df(spark, rows, schemas.TAG_FEED), scorecard
    )
    assert_rows_equal(
        replayed.drop("ipid", "malicious"),
        [
            (0, None, None, None),
            (1, "2020-06-06", 38, 39),
            (4, "2020-06-06", 38, 39),
            (5, "2020-06-07", 38, 38),
        ],
    )
