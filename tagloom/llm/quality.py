"""Quality filtering by multivariate outlier detection per language and source.

Fixed thresholds do not generalize across text types. Instead, each text is represented as a feature
vector of transformed statistics and scored by its Mahalanobis distance under a robust estimate of
its group's mean and covariance. The estimate tolerates a source with 25% low-quality text.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from tagloom.llm import arrays
from tagloom.llm.corpus import annotate
from tagloom.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from tagloom.llm.words import WHITESPACE_TABLE, WHITE_SPACE, WordBuffer
from tagloom.scratch import as_scratch_table, broadcast_if_small
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_STATISTICS = (*BASE_STATISTICS, "n_lines", "n_capitals", "n_punctuation")

# Maps each feature expression to the baseline spread expected even in homogeneous sources. The
# transforms stabilize variance: square root for ratios, logarithm for lengths.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_punctuation / word_chars)": 0.04,
}

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``source`` with the counts used for quality filtering.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the
    non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words``
    the words covered by trigrams that occur more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in _STATISTICS)
    return annotate(
        docs, _compute_batch_statistics, schema, ("doc_id", "lang", "source")
    )


def _compute_batch_statistics(texts: list[bytes]) -> list:
    def count_chars(characters: bytes) -> list[int]:
        return [len(text) - len(text.translate(None, characters)) for text in texts]

    words = WordBuffer.of(texts, WHITESPACE_TABLE)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        words.counts(),
        [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        count_chars(SYMBOLS),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
        count_chars(string.ascii_uppercase.encode()),
        count_chars(string.punctuation.encode()),
    ]


def _count_repeated_words(words: WordBuffer) -> np.ndarray:
    ids, _ = words.numbered()
    text_ids = arrays.bounds_to_segment_ids(words.bounds)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = arrays.composite_keys(
        text_ids[starts], ids[starts], ids[starts + 1], ids[starts + 2]
    )
    order = arrays.fast_argsort(trigrams)
    repeat_starts = starts[
        order[arrays.duplicate_mask(arrays.run_start_mask(trigrams[order]))]
    ]
    return arrays.segment_sums(
        arrays.interval_mask(repeat_starts, repeat_starts + 3, len(words)), words.bounds
    )


def evaluate_quality(
    docs: DataFrame,
    quantile: float = 0.9999,
    support_fraction: float = 0.75,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``compute_text_statistics`` columns plus ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty text) or if
    more than half of its words are repeats. The remaining texts are used to fit the group
    estimates, and are kept if their Mahalanobis distance is within the given ``quantile`` for
    normally distributed data.

    A null language or source is treated as a regular group key. A source with fewer than
    ``min_group_size`` texts in a language falls back to the language-level estimate, and a language
    with too few falls back to the corpus-level estimate. If the corpus is also too small, the
    distance is null and only the base rules apply.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    stats_df = as_scratch_table(
        compute_text_statistics(docs).withColumn("base_failed", base_failed)
    )
    feature_vector = when(~col("base_failed"), array(*map(expr, _FEATURES)))
    features_df = stats_df.withColumns(
        {
            "point": feature_vector,
            "own": _group_key("lang", "source"),
            "wider": _group_key("lang"),
            "all": _group_key(),
        }
    )
    points_df = features_df.filter(~col("base_failed")).select(
        explode(array("own", "wider", "all")).alias("group"), "point"
    )
    estimates_df = fit_robust_covariance(
        points_df, list(_FEATURES.values()), support_fraction, min_group_size
    )

    fitted_groups_df = broadcast_if_small(estimates_df.select("group"))
    distance = sqrt(squared_distance(len(_FEATURES)))
    is_outlier = col("distance") > chi_square_quantile(quantile, len(_FEATURES)) ** 0.5
    return (
        features_df.join(
            fitted_groups_df.selectExpr("group AS own", "group AS by_source"),
            "own",
            "left",
        )
        .join(
            fitted_groups_df.selectExpr("group AS wider", "group AS by_language"),
            "wider",
            "left",
        )
        .withColumn("group", coalesce("by_source", "by_language", "all"))
        .join(broadcast_if_small(estimates_df), "group", "left")
        .select(*stats_df.columns, distance.alias("distance"))
        .withColumn("kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False)))
    )


def _group_key(*col_names: str) -> Column:
    return xxhash64(to_json(array(*[col(name).cast("string") for name in col_names])))
