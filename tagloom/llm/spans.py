"""Utilities for text spans, represented as mappings with a ``start`` and an exclusive ``end``."""

from collections.abc import Iterable, Sequence
from typing import AnyStr

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def merged(spans: Iterable[dict]) -> list[dict]:
    """Sort and merge overlapping or adjacent spans, keeping the first span's other fields."""
    merged_spans = []
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(dict(span))
    return merged_spans


def split_around_spans(text: AnyStr, spans: Sequence[dict]) -> list[AnyStr]:
    """Return the text before, between and after ``spans``, which must be sorted and disjoint."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
