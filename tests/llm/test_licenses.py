import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagloom.llm.license_rules import BASE_PHRASES
from tagloom.llm.licenses import (
    Detection,
    Rule,
    LicenseScanner,
    default_rules,
    resolve_overlaps,
    scan_licenses,
)
from tagloom.llm.words import PUNCTUATION_LOWERCASE_TABLE, WordBuffer
from tests.llm.corpora import make_edge_case_rows, corpus, numbered

RULES = default_rules()
SCANNER = LicenseScanner(RULES)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3": ["agpl-3.0"],
    "Dual: GPLv2 or the 3-Clause BSD License.": ["gpl-2.0", "bsd-3-clause"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the MIT license, but the ISC license.": ["isc"],
    "Send a cc by e-mail about the public domain name.": [],
    "The summit licensed nothing.": [],
}


def detect_licenses(text):
    return SCANNER.detect(WordBuffer.of([text.encode()], PUNCTUATION_LOWERCASE_TABLE))[
        0
    ]


@pytest.mark.parametrize(("text", "labels"), NOTICES.items())
def test_assigns_most_specific_label_to_notices(text, labels):
    assert [
        detection.rule.label for detection in resolve_overlaps(detect_licenses(text))
    ] == labels


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 200
    for rule in RULES:

        @settings(
            max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
        )
        @given(
            st.from_regex(re.sub(r"\[\^ \]\+", "word", rule.pattern), fullmatch=True)
        )
        def assert_rule_detected(text):
            assert rule in [
                detection.rule for detection in detect_licenses(f"Some {text}, more.")
            ]

        assert_rule_detected()


def test_resolves_overlaps_by_containment_and_priority():
    def make_detection(label, start, end, priority):
        return Detection(start, end, Rule(label, (), "", priority, 0.5))

    detections = [
        make_detection("inner", 1, 3, 1),
        make_detection("outer", 0, 4, 1),
        make_detection("weak outer", 10, 20, 1),
        make_detection("strong inner", 12, 14, 2),
        make_detection("shorter", 30, 33, 1),
        make_detection("longer", 32, 37, 1),
        make_detection("first of a tie", 40, 42, 1),
        make_detection("a second", 40, 42, 1),
        make_detection("adjacent", 42, 43, 0),
    ]
    labels = [detection.rule.label for detection in resolve_overlaps(detections)]
    assert labels == ["outer", "strong inner", "longer", "first of a tie", "adjacent"]


def test_mentions_match_brute_force(spark):
    texts = [
        *NOTICES,
        "cc by CC_BY cc\n\nby écc by",
        "apache",
        "license mit",
        "license",
    ]
    rows = make_edge_case_rows() + numbered(
        [*texts, "x " * 50_000 + "GNU general-public LICENSE"]
    )
    scanned = scan_licenses(corpus(spark, rows, 1), keep=["text"]).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (row.text or "").encode().lower())
        expected = [
            (label, i, i + len(phrase_words))
            for i in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[i : i + len(phrase_words := phrase.encode().split())]
            == phrase_words
        ]
        assert (row.n_words, row.mentions) == (len(words), expected)
        assert 0 < row.score < 1 if row.mentions or row.detections else row.score == 0
