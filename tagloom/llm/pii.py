"""Detect and redact PII with regex patterns and a character-level BiLSTM-CRF tagger.

The tagger processes every character. Each text is split into overlapping windows, which are decoded
in batches. The tag paths of adjacent windows are stitched together where they agree, so a span may
cross any number of windows. Regex matches are always retained; the tagger only adds spans.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, xxhash64

from tagloom.llm import lstm_crf
from tagloom.llm.adam import Adam, Weights
from tagloom.llm.arrays import run_start_mask
from tagloom.llm.corpus import CachedBroadcast, annotate
from tagloom.llm.pii_examples import SPANS_SCHEMA
from tagloom.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tagloom.llm.spans import split_around_spans, merged
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_CHARS = 448
OVERLAP_CHARS = 48
MIN_SPAN_CHARS = 7
MIN_CONFIDENCE = 0.5

_OUTSIDE_TAG = 0
_TRAINING_CHARS = 88
_INFERENCE_BATCH_SIZE = 1024
_NOT_ASCII, _EDGE = 128, 129
# Spans of a fixed-format kind must contain a match for its pattern. Other kinds are free-form.
_REQUIRED_PATTERNS = dict.fromkeys(
    ("ip", "card", "phone", "national_id"), re.compile(r"[0-9]")
) | {"email": re.compile(r"[0-9@]|[\[(]at[\])]")}


def _symbol_features() -> np.ndarray:
    """Build character-class and one-hot identity features for each symbol.

    The identity features are down-weighted so that rare letters behave like their class.
    """
    char_classes = [r"[0-9]", r"[a-z\x80]", r"[A-Z]", r"[\s\x81]"]
    class_mask = np.array(
        [
            [bool(re.match(pattern, chr(code))) for pattern in char_classes]
            for code in range(_EDGE + 1)
        ]
    )
    identity = np.diag(np.where(class_mask.any(axis=1), 0.2, 1.0))
    return np.hstack([class_mask, identity]).astype(np.float32)


_FEATURES = _symbol_features()


def _symbols(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _NOT_ASCII
    ).astype(np.uint8)


def _windows(values: np.ndarray, size: int, overlap: int, pad_value: int) -> np.ndarray:
    """Split ``values`` into one or more sliding windows of ``size``, padding the last one."""
    stride = size - overlap
    n_windows = max(-(-(len(values) - overlap) // stride), 1)
    padded = np.full(n_windows * stride + overlap, pad_value, values.dtype)
    padded[: len(values)] = values
    return sliding_window_view(padded, size)[::stride]


def stitch_paths(
    paths: np.ndarray, overlap: int, values: np.ndarray | None = None
) -> np.ndarray:
    """Merge the tag paths of consecutive windows, or their aligned ``values`` if given.

    Adjacent windows are spliced at the matching tag closest to the midpoint of their overlap,
    where both have context. If no tags match, they are spliced at the midpoint.
    """
    left_tags = paths[:-1, -overlap:]
    right_tags = paths[1:, :overlap]
    positions = np.arange(overlap)
    splice_points = (
        abs(positions - overlap // 2) + overlap * (left_tags != right_tags)
    ).argmin(axis=1)
    values = paths if values is None else values
    stitched = values[:, :-overlap].copy()
    np.copyto(
        stitched[1:, :overlap],
        values[:-1, -overlap:],
        where=positions < splice_points[:, None],
    )
    return np.append(stitched, values[-1, -overlap:])


@dataclass(frozen=True)
class PiiTagger:
    """A trained BiLSTM-CRF tagger. Tag 0 is the outside tag; tag ``i`` maps to ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: list[str]) -> list[list[dict]]:
        """Return the predicted spans of each text, one per run of the same PII tag."""
        return [
            [span for span, _ in scored_spans]
            for scored_spans in self.rated_spans(texts)
        ]

    def rated_spans(self, texts: list[str]) -> list[list[tuple[dict, float | None]]]:
        """Return each span with its mean tag probability, or None for fixed-format kinds."""
        windows = [
            _windows(_symbols(text), WINDOW_CHARS, OVERLAP_CHARS, _EDGE)
            for text in texts
        ]
        stacked = np.concatenate(windows)
        decoded = map(
            self._decode,
            np.array_split(stacked, -(-len(stacked) // _INFERENCE_BATCH_SIZE)),
        )
        split_indices = np.cumsum([len(text_windows) for text_windows in windows])
        paths, probs = (
            np.split(np.concatenate(parts), split_indices) for parts in zip(*decoded)
        )
        return [
            self._runs(text_paths, text_probs, len(text)) if text_paths.any() else []
            for text, text_paths, text_probs in zip(texts, paths, probs)
        ]

    def _decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's Viterbi path and, if it has a free-form tag, its tag marginals."""
        transition = self.weights["transition"]
        emissions = lstm_crf.compute_emissions(
            self.weights, _FEATURES, windows.T.copy()
        )
        tags = lstm_crf.viterbi_decode(emissions, transition)
        is_free_form = np.array(
            [False, *(kind not in _REQUIRED_PATTERNS for kind in self.kinds)]
        )
        probs = np.zeros(tags.shape, np.float32)
        needs_probs = is_free_form.take(tags).any(axis=0)
        if needs_probs.any():
            probs[:, needs_probs] = lstm_crf.tag_marginals(
                emissions[..., needs_probs], transition, tags[:, needs_probs]
            )
        return tags.T, probs.T

    def _runs(self, paths: np.ndarray, probs: np.ndarray, n_chars: int) -> list[tuple]:
        path = stitch_paths(paths, OVERLAP_CHARS)[:n_chars]
        path_probs = stitch_paths(paths, OVERLAP_CHARS, probs)
        starts = np.flatnonzero(run_start_mask(path)).tolist()
        scored_spans = []
        for start, end in zip(starts, [*starts[1:], len(path)]):
            if path[start] != _OUTSIDE_TAG:
                kind = self.kinds[path[start] - 1]
                confidence = (
                    None
                    if kind in _REQUIRED_PATTERNS
                    else float(path_probs[start:end].mean())
                )
                scored_spans.append(
                    ({"kind": kind, "start": start, "end": end}, confidence)
                )
        return scored_spans


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 8000, **fit_kwargs
) -> PiiTagger:
    """Train the tagger on short ``text`` values and their ``spans`` (code point offsets).

    Collects up to ``max_examples`` rows to the driver, choosing those with the smallest hashes.
    Training is deterministic for a given set of rows. Null texts are skipped, and null spans are
    treated as empty.
    """
    examples_df = labelled_df.select("text", "spans").filter(col("text").isNotNull())
    return fit_tagger(
        examples_df.orderBy(xxhash64("text", "spans")).take(max_examples), **fit_kwargs
    )


def fit_tagger(
    examples: Sequence[tuple],
    steps: int = 400,
    batch_size: int = 48,
    hidden_size: int = 10,
    learning_rate: float = 0.04,
) -> PiiTagger:
    """Fit a tagger by maximizing the CRF likelihood of texts with ``(kind, start, end)`` spans."""
    if not examples:
        raise ValueError("the tagger needs at least one labelled text")
    observed_kinds = {kind for _, spans in examples for kind, _, _ in spans or []}
    kinds = (*PATTERN_KINDS, *sorted(observed_kinds - set(PATTERN_KINDS)))

    symbols, tags = [], []
    for text, spans in examples:
        path = np.zeros(len(text), np.int8)
        for kind, start, end in spans or []:
            path[start:end] = kinds.index(kind) + 1
        symbols.append(_windows(_symbols(text), _TRAINING_CHARS, 0, _EDGE))
        tags.append(_windows(path, _TRAINING_CHARS, 0, _OUTSIDE_TAG))
    symbols = np.concatenate(symbols).T
    tags = np.concatenate(tags).T

    weights = lstm_crf.init_weights(_FEATURES.shape[1], len(kinds) + 1, 8, hidden_size)
    optimizer = Adam(weights)
    rng = np.random.default_rng(0)
    for step in range(steps):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        _, gradients = lstm_crf.loss_and_gradients(
            weights,
            _FEATURES,
            symbols.take(batch_indices, axis=1),
            tags.take(batch_indices, axis=1),
        )
        # Clip the global gradient norm to 1, since recurrent gradients occasionally spike.
        norm = max(
            sum(float(np.square(grad).sum()) for grad in gradients.values()) ** 0.5, 1
        )
        clipped = {name: grad / norm for name, grad in gradients.items()}
        optimizer.step(clipped, learning_rate * min(1, 2 * (1 - step / steps)))
    return PiiTagger(kinds, weights)


def find_personal_data(
    docs: DataFrame, tagger: PiiTagger, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` plus ``pattern_spans``, all ``spans`` and the ``redacted`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Spans are
    sorted by kind (regex kinds first), then by start.

    A predicted numeric or email span is added if it has at least 7 characters and contains a digit
    (or, for emails, an at sign) outside the regex matches. A credential or other learned kind is
    added, regardless of content or length, if its confidence exceeds 0.5 and the regex matches do
    not fully cover it.

    In ``redacted``, each merged span is replaced with a placeholder such as ``[EMAIL]``. The column
    is null if no PII is found, including for null or empty text.
    """
    schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, redacted string"
    return annotate(
        docs,
        partial(_detect_pii, tagger=CachedBroadcast(docs.sparkSession, tagger)),
        schema,
        keep_cols,
    )


def _detect_pii(bodies: list[bytes], tagger: CachedBroadcast[PiiTagger]) -> list:
    tagger = tagger.get()
    texts = [body.decode(errors="replace") for body in bodies]
    rows = []
    for text, model_spans in zip(texts, tagger.rated_spans(texts)):
        regex_spans = pattern_spans(text)
        spans = regex_spans + _filter_model_spans(text, regex_spans, model_spans)
        spans.sort(key=lambda span: (tagger.kinds.index(span["kind"]), span["start"]))
        rows.append((regex_spans, spans, _redact_spans(text, spans) if spans else None))
    return list(zip(*rows))


def _filter_model_spans(
    text: str, regex_spans: list[dict], model_spans: list[tuple]
) -> list[dict]:
    merged_spans = merged(regex_spans)
    blanks = [" " * (span["end"] - span["start"]) for span in merged_spans]
    masked_text = "".join(
        part + blank
        for part, blank in zip(split_around_spans(text, merged_spans), [*blanks, ""])
    )

    def should_keep(span: dict, confidence: float | None) -> bool:
        uncovered = masked_text[span["start"] : span["end"]]
        if required_pattern := _REQUIRED_PATTERNS.get(span["kind"]):
            return len(uncovered) >= MIN_SPAN_CHARS and bool(
                required_pattern.search(uncovered)
            )
        return confidence > MIN_CONFIDENCE and not uncovered.isspace()

    return [span for span, confidence in model_spans if should_keep(span, confidence)]


def _redact_spans(text: str, spans: list[dict]) -> str:
    merged_spans = merged(spans)
    placeholders = [f"[{span['kind'].upper()}]" for span in merged_spans]
    return "".join(
        part + placeholder
        for part, placeholder in zip(
            split_around_spans(text, merged_spans), [*placeholders, ""]
        )
    )


def redact_personal_data(
    docs: DataFrame, tagger: PiiTagger, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` for every row, redacting ``text`` and updating ``n_chars`` if present.

    Rows without PII are unchanged.
    """
    replacements = {"text": col("redacted"), "n_chars": length("redacted")}
    return find_personal_data(docs, tagger, keep_cols).select(
        *[
            (
                coalesce(replacements[name], name).alias(name)
                if name in replacements
                else name
            )
            for name in keep_cols
        ]
    )
