"""Tests for column expressions. The malformed addresses and documents are synthetic."""

import json
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tagloom.functions import addresses, days, documents, strict_json, tokens
from tagloom.functions.counts import exact_product, fraction_sort_key
from tests.support import make_df

TEXT = "text"
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"{TEXT} {data_type}")
    return dict(df.select(TEXT, expression).collect())


def assert_maps(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


@few_examples
@given(st.lists(st.ip_addresses(v=4), min_size=30))
def test_ipv4_conversion_matches_standard_library(spark, ips):
    ip_long = addresses.ipv4_to_long(TEXT)
    round_trip = struct(ip_long, addresses.long_to_ipv4(ip_long))
    assert_maps(spark, round_trip, {str(ip): (int(ip), str(ip)) for ip in ips})


def test_octets_up_to_255_are_valid_with_or_without_zero_padding(spark):
    octets = {str(n).zfill(width) for n in range(1000) for width in (1, 2, 3)}
    expected = {
        f"0.0.0.{octet}": int(octet) if int(octet) <= 255 else None for octet in octets
    }
    assert_maps(spark, addresses.ipv4_to_long(TEXT), expected)


@few_examples
@given(st.lists(st.tuples(*[st.ip_addresses(v=4).map(int)] * 2), max_size=2))
@example(addresses.PRIVATE_RANGES)
@example(addresses.LEGACY_RANGES)
@example([(0, addresses.LAST_ADDRESS)])
def test_range_regex_matches_numeric_comparison(spark, ranges):
    offsets = [sign * 256**power for sign in (-1, 0, 1) for power in range(4)]
    ip_longs = {
        (bound + offset) % 2**32
        for bounds in ranges
        for bound in bounds
        for offset in offsets
    }
    expected = {
        ".".join(str(octet).zfill(width) for octet in ip_long.to_bytes(4)): not any(
            first <= ip_long <= last for first, last in ranges
        )
        for ip_long in ip_longs
        for width in (1, 3)
    }
    assert_maps(
        spark, addresses.is_ipv4_outside(TEXT, ranges), expected | {"1.2.3.4\n": False}
    )


def test_malformed_addresses_convert_to_null(spark):
    malformed = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.4\n",
        " 1.2.3.4",
        "1.2.3.4:80",
        "::1",
    ]
    malformed += [
        "1.2.3.0004",
        "1..2.3",
        "+1.2.3.4",
        "１.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    assert_maps(spark, addresses.ipv4_to_long(TEXT), dict.fromkeys(malformed))


def test_network_names_have_no_leading_zeros(spark):
    start = addresses.network_start(addresses.ipv4_to_long(TEXT), 16)
    assert_maps(
        spark, addresses.network_name(start, lit(16)), {"240.001.2.3": "240.1.0.0/16"}
    )


def test_is_valid_day_accepts_only_strict_calendar_dates(spark):
    invalid = [
        "",
        "2021-02-29",
        "2020-6-1",
        "2020-06-01 ",
        "2020-06-01\n",
        "0000-01-01",
        "20200601",
    ]
    expected = {"2020-02-29": True, **dict.fromkeys(invalid, False)}
    assert_maps(spark, days.is_valid_day(col(TEXT)), expected)


def test_matches_day_accepts_lenient_date_formats(spark):
    matching = [
        "2020-06-01",
        "  2020-6-1 ",
        "2020-06-1T",
        "2020-6-01 10:00:00",
        "2020-06-01 junk",
    ]
    non_matching = [
        "2020-06-10",
        "2020-6-11",
        "2020-06-011",
        "2020-06",
        "2020/06/01",
        "20200601",
        "junk",
    ]
    expected = {**dict.fromkeys(matching, True), **dict.fromkeys(non_matching, False)}
    assert_maps(spark, days.matches_day(col(TEXT), "2020-06-01"), expected)


@pytest.mark.parametrize(
    "text", ["2020-02-30", "2020-6-1", "20200601", "", "2020-06-01' OR 1=1"]
)
def test_invalid_run_date_is_rejected(text):
    with pytest.raises(ValueError, match="not a real"):
        days.checked_day(text)


def test_run_date_defaults_to_today():
    before = date.today()
    assert before <= date.fromisoformat(days.checked_day()) <= date.today()


def test_reversed_date_range_is_rejected():
    with pytest.raises(ValueError, match="after the last day"):
        days.validate_period("2020-06-02", "2020-06-01")


def test_time_buckets_ignore_daylight_saving(spark):
    expected = {datetime(2020, 3, 8, 2, 59, 59, 999999): datetime(2020, 3, 8, 2, 30)}
    assert_maps(spark, days.time_bucket_start(col(TEXT), 30), expected, "timestamp_ntz")


def test_tokens_truncate_at_second_colon_and_decode_to_tag_and_weight(spark):
    cases = {
        ("T", "1"): ("T:1", "T", "1"),
        ("T", None): ("T", "T", None),
        ("T", ""): ("T:", "T", ""),
        ("T", "2:9"): ("T:2", "T", "2"),
        ("T:x", "1"): ("T:x", "T", "x"),
        (" T\t ", " 1"): (" T\t : 1", "T\t", " 1"),
    }
    token = tokens.encode_token("tagid", "tagweight")
    df = make_df(spark, cases, "tagid string, tagweight string").select(
        struct("*"), struct(token, tokens.token_tag(token), tokens.token_weight(token))
    )
    assert dict(df.collect()) == cases


@few_examples
@given(st.lists(st.text(), min_size=30))
def test_bulk_action_line_round_trips_any_document_id(spark, ids):
    lines = evaluate(spark, documents.bulk_action_line("ip_tag", col(TEXT)), ids)
    for doc_id, line in lines.items():
        assert "\n" not in line
        assert json.loads(line) == {"index": {"_index": "ip_tag", "_id": doc_id}}


def test_is_json_object_follows_json_spec(spark):
    valid = ["{}", ' \n{"a":\r\n1,"a":2}\t', '{"a":1e999}', '{"a":' + "9" * 5000 + "}"]
    invalid = [
        None,
        "",
        "[]",
        "null",
        "{'a':1}",
        '{"a":1}x',
        "{}{}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += ['{"a":1,}', '{"a":"\n"}', '{"a":"\\x"}', "﻿{}", '{"a":1/**/}']
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_maps(spark, strict_json.is_json_object(col(TEXT)), expected)


def test_json_field_types_decodes_keys_and_keeps_last_duplicate(spark):
    expected = {
        '{"\\u0061":1,"a":"1","b":{"c":[]},"d":null}': {
            "a": "string",
            "b": "object",
            "d": "null",
        },
        '{"\\ud800":true}': {"�": "boolean"},
        "[1]": {},
    }
    assert_maps(spark, strict_json.json_field_types(col(TEXT)), expected)


def test_products_and_fraction_ordering_are_exact_for_large_counts(spark):
    n = 10**12 - 1
    fractions = [(n - 1, n), (n - 2, n - 1), (n - 3, n - 2), (1, n)]
    df = make_df(spark, fractions, "a bigint, b bigint")
    sorted_df = df.sort(fraction_sort_key(df.a, df.b)).select(
        "*", exact_product(df.a, df.b)
    )
    expected = sorted(fractions, key=lambda pair: Fraction(*pair))
    assert sorted_df.collect() == [(a, b, a * b) for a, b in expected]
