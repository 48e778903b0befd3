"""Language identification using prediction by partial matching (PPM).

Each language has a context tree with contexts of up to ``order`` bytes. A byte is encoded in the
longest context in which it was observed, after one escape from each longer context. Escape
probabilities use method C with exclusion: bytes ruled out by a longer context are excluded from
shorter ones. Counts are frozen after training, so the code length of a text is exact and
independent of other texts. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tagloom.llm.arrays import lengths_to_bounds, eight_byte_windows, segment_sums
from tagloom.llm.corpus import CachedBroadcast, annotate, iter_text_slices
from tagloom.scratch import broadcast_if_small
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6

# Left padding for each text. This byte never occurs in valid UTF-8.
_PADDING = b"\xff" * 7
_SAMPLING_BUCKETS = 1 << 52


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Pack each byte and its ``order`` preceding bytes into an integer, in big-endian order."""
    windows = np.concatenate([eight_byte_windows(_PADDING + text) for text in texts])
    return (windows & _ngram_mask(order)).view(np.int64)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class _ContextLevel:
    """Next-byte counts for all contexts of a single order."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        lower_level: _ContextLevel | None,
    ):
        self.mask = _ngram_mask(order)
        self.grams, ngram_idx = np.unique(ngrams & self.mask, return_inverse=True)
        self.counts = np.bincount(ngram_idx, counts)
        self.contexts, context_idx = np.unique(self.grams >> 8, return_inverse=True)
        self.escapes = np.bincount(context_idx)
        self.totals = np.bincount(context_idx, self.counts) + self.escapes
        # Total count of each context's bytes at the next lower order, excluded after an escape.
        self.excluded = np.zeros(len(self.contexts))
        if lower_level:
            indices, _ = _search_sorted(
                lower_level.grams, self.grams & lower_level.mask
            )
            self.excluded = np.bincount(context_idx, lower_level.counts[indices])


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.n_bytes = int(counts.sum())
        self._depths = [_ContextLevel(ngrams, counts, 0, None)]
        for length in range(1, order + 1):
            self._depths.append(_ContextLevel(ngrams, counts, length, self._depths[-1]))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for level in reversed(self._depths):
            queries = ngrams[pending] & level.mask
            context_idx, has_context = _search_sorted(level.contexts, queries >> 8)
            ngram_idx, seen = _search_sorted(level.grams, queries)
            weight = np.where(seen, level.counts[ngram_idx], level.escapes[context_idx])
            bits[pending] += has_context * np.log2(
                (level.totals[context_idx] - excluded) / weight
            )
            pending = pending[~seen]
            excluded = (has_context * level.excluded[context_idx])[~seen]
        bits[pending] += np.log2(max(256 - len(self._depths[0].grams), 1))
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """Trained context trees, keyed by language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        encoded = pa.array(extract_ngrams(texts, self.order)).dictionary_encode()
        ngrams, indices = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        indices = indices[encoded.indices.to_numpy()]
        bounds = lengths_to_bounds([len(text) for text in texts])
        bits = (tree.code_lengths(ngrams)[indices] for tree in self.trees.values())
        return np.column_stack([segment_sums(costs, bounds, float) for costs in bits])

    def predict(self, texts: list[bytes]) -> tuple[Sequence, ...]:
        """Return the predicted language, posterior probability and bits per byte for each text."""
        if not self.trees:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        predictions = np.array(list(self.trees), object)[bits.argmin(axis=1)]
        has_letter = np.array(
            [any(map(str.isalpha, text.decode(errors="ignore"))) for text in texts]
        )
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            np.ma.array(
                min_bits / [len(text) or 1 for text in texts], mask=~has_letter
            ),
        )


def train_language_models(
    labelled_docs: DataFrame, order: int = 4, max_sample_bytes: int = 16 * 1024 * 1024
) -> LanguageModels:
    """Train a context tree for each ``lang`` on its ``text``, skipping nulls and empty texts.

    ``max_sample_bytes`` is split evenly across languages. For each language, distinct whole texts
    are sampled in hash order until its budget is reached. This bounds the size of the trees, which
    are broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            texts_by_language = {}
            for language, text in zip(batch["lang"].to_pylist(), texts):
                texts_by_language.setdefault(language, []).append(text)
            for language, lang_texts in texts_by_language.items():
                ngrams, counts = np.unique(
                    extract_ngrams(lang_texts, order), return_counts=True
                )
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})

    counts = (
        _sample_training_texts(labelled_docs, max_sample_bytes)
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        language: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for language, group in counts.groupby("lang")
    }
    return LanguageModels(order, trees)


def _sample_training_texts(labelled_docs: DataFrame, max_bytes: int) -> DataFrame:
    n_bytes = octet_length("text")
    docs = labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
    docs = docs.where(col("lang").isNotNull() & (n_bytes > 0))
    bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    totals = broadcast_if_small(
        docs.select("lang", bucket.alias("draw"), n_bytes.alias("size"))
        .distinct()
        .groupBy("lang")
        .agg(F.sum("size").alias("total"), F.min("draw").alias("first"))
    )
    lang_budget = max_bytes / max(totals.count(), 1)
    # Downsample each language to about twice its budget to bound the window partition size.
    sampled_docs = docs.join(totals, "lang").where(
        (bucket / _SAMPLING_BUCKETS * col("total") < 2 * lang_budget)
        | (bucket == col("first"))
    )
    window = (
        Window.partitionBy("lang")
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sampled_docs.select("lang", "text")
        .distinct()
        .withColumn("before", F.sum(n_bytes).over(window) - n_bytes)
        .where(col("before") < lang_budget)
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``bits_per_byte``.

    Predictions use only the text. ``score`` is the predicted language's posterior probability under
    a uniform prior, and ties are broken alphabetically. Texts that are null or contain no letters
    are labelled ``und`` with score 0 and null ``bits_per_byte``, as are all texts if no language
    models were trained.
    """
    broadcast_models = CachedBroadcast(docs.sparkSession, models)
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate(
        docs, lambda texts: broadcast_models.get().predict(texts), schema, keep
    )


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    keep: Sequence[str],
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Return the ``keep`` columns of documents confidently identified as a known language.

    A document is dropped if it has no letters, if no language reaches ``min_score``, or if even the
    best model exceeds ``max_bits_per_byte``, as happens with unseen scripts and noise. If no
    language models were trained, every document that contains a letter is kept.
    """
    if not models.trees:
        return docs.where(col("text").rlike(r"\p{L}")).select(*keep)
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return identify_languages(docs, models, keep).where(is_confident).select(*keep)
