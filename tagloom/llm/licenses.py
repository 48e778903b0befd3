"""Scan documents for license notices using prioritized regex rules.

A keyword prefilter (one lookup per word) selects the candidate rules for each text, so most texts
skip regex matching entirely. Overlapping detections are then resolved in two steps. First, a
detection contained in a longer one of equal or higher priority is suppressed, so "CC BY-NC" is not
also reported as "CC BY". Any remaining overlaps are resolved in favor of the higher priority.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.llm.corpus import CachedBroadcast, annotate
from tagloom.llm.license_rules import BASE_PHRASES, MACROS, TIERS
from tagloom.llm.words import PUNCTUATION_LOWERCASE_TABLE, WordBuffer
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NO_LICENSE = "-"
BASE_CONFIDENCE = 0.3


class Rule(NamedTuple):
    """A regex over space-separated words, run only on texts that contain one of its keywords."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    rule: Rule


def default_rules() -> list[Rule]:
    """Parse the built-in rules and return them in definition order."""
    rules = []
    for rank, (lines, confidence) in enumerate(TIERS):
        for line in lines.strip().splitlines():
            label, keywords, pattern = line.split(" : ")
            for macro, expansion in MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(
                Rule(
                    label, (*keywords.split(),), pattern, len(TIERS) - rank, confidence
                )
            )
    return rules


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Resolve overlaps by containment and priority, drop disclaimers, and sort by position.

    Ties between overlapping detections of equal priority are broken by longest span, then earliest
    start, then input order.
    """
    candidates, max_ends = [], {}
    for detection in sorted(
        detections, key=lambda d: (d.start, -d.end, -d.rule.priority)
    ):
        priority = detection.rule.priority
        if not any(
            end >= detection.end for level, end in max_ends.items() if level >= priority
        ):
            candidates.append(detection)
            max_ends[priority] = detection.end

    selected, covered = [], set()
    for detection in sorted(
        candidates, key=lambda d: (-d.rule.priority, d.start - d.end)
    ):
        if covered.isdisjoint(span := range(detection.start, detection.end)):
            covered.update(span)
            selected.append(detection)
    return sorted(
        detection for detection in selected if detection.rule.label != NO_LICENSE
    )


class LicenseScanner:
    """Matches texts against compiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        index = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                index[f"{keyword} "].append(rule_id)
        self._keywords = pa.array(list(index), pa.large_binary())
        self._opened = [*index.values()]

    def detect(self, words: WordBuffer) -> list[list[Detection]]:
        """Return all matches for each text, in rule order."""
        keyword_ids = words.places_in(self._keywords)
        hits = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for row, keyword_id in zip(
            words.bounds.searchsorted(hits, "right") - 1, keyword_ids[hits]
        ):
            candidate_rules[row].update(self._opened[keyword_id])

        detections = [[] for _ in words.counts()]
        for row, rule_ids in candidate_rules.items():
            text = b" " + words.text(row)
            offsets = words.offsets[words.bounds[row] : words.bounds[row + 1] + 1]
            for rule_id in sorted(rule_ids):
                for match in self._patterns[rule_id].finditer(text):
                    start, end = offsets.searchsorted(
                        offsets[0] + match.span()
                    ).tolist()
                    detections[row].append(Detection(start, end, self._rules[rule_id]))
        return detections


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``mentions``, ``detections`` and ``score``.

    ``mentions`` lists every occurrence of the four base phrases, and ``detections`` lists the rule
    matches after overlap resolution. Both are sorted by position and contain ``label``, ``start``
    and exclusive ``end``, using zero-based word offsets. ``score`` is the probability that at least
    one label is correct, assuming independent errors (noisy-OR). A null or empty text yields zero
    words, empty lists and score 0.
    """
    phrase_rules = [
        Rule(label, (phrase.split()[0],), phrase, 0, BASE_CONFIDENCE)
        for phrase, label in BASE_PHRASES.items()
    ]
    rules = default_rules() if rules is None else rules
    scanners = CachedBroadcast(
        docs.sparkSession, (LicenseScanner(phrase_rules), LicenseScanner(rules))
    )

    def scan_batch(texts: list[bytes]) -> list:
        words = WordBuffer.of(texts, PUNCTUATION_LOWERCASE_TABLE)
        mentions, matches = (scanner.detect(words) for scanner in scanners.get())
        detections = [resolve_overlaps(doc_matches) for doc_matches in matches]
        scores = [_combine_confidences(m + d) for m, d in zip(mentions, detections)]
        return [
            words.counts(),
            [*map(_to_spans, mentions)],
            [*map(_to_spans, detections)],
            scores,
        ]

    spans_type = "array<struct<label:string,start:long,end:long>>"
    schema = (
        f"n_words long, mentions {spans_type}, detections {spans_type}, score double"
    )
    return annotate(docs, scan_batch, schema, keep)


def _to_spans(detections: list[Detection]) -> list[tuple]:
    return [(d.rule.label, d.start, d.end) for d in sorted(detections)]


def _combine_confidences(detections: list[Detection]) -> float:
    rules = sorted((d.rule for d in detections), key=lambda rule: rule.confidence)
    max_confidence_by_label = {rule.label: rule.confidence for rule in rules}
    return 1.0 - math.prod(
        1 - confidence for confidence in max_confidence_by_label.values()
    )
