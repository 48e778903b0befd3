"""Score the novelty of an address's tag combination against all previous days.

A pair's surprise is ``-ln((nAB + 1) / (min(nA, nB) + 2))`` over previous address-days. It is high
when the rarer tag was seen often but seldom co-occurred with the other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, log, struct, when

from tagloom.algorithms.bitsets import Vocabulary, unpack_bits, to_word_matrix
from tagloom.algorithms.pairing import self_join_pairs
from tagloom.algorithms.products import build_cooccurrence_matrix
from tagloom.functions.days import checked_day
from tagloom.operators.baskets import ADDRESS_DAY_KEY, PAIR_COLUMNS, Baskets
from tagloom.operators.slices import entity_tag_pairs, on_day, daily_observations
from tagloom.operators.tag_classes import TagClasses
from tagloom.scratch import broadcast_if_small, materialize
from tagloom.workers import split_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Surprise score for any pair containing a previously unseen tag.
_UNSEEN_PAIR_SURPRISE = math.log(2)
_PROFILES_PER_BATCH = 4096


def profile_surprise(tags: DataFrame, day: str) -> DataFrame:
    """Return the mean and max pair surprise for each address with at least two tags on ``day``."""
    current_tags = entity_tag_pairs(on_day(tags, day))
    history = daily_observations(tags.filter(col("dt") < checked_day(day)))
    vocabulary = Vocabulary.of(current_tags)
    if vocabulary is None:
        scores = _compute_surprise_by_joins(
            materialize(current_tags.distinct()), history
        )
    else:
        scores = _compute_surprise_by_matrix(current_tags, history, vocabulary)
    n_pairs = col("n_tags") * (col("n_tags") - 1) / 2
    return scores.filter(n_pairs > 0).select(
        "ipid",
        "n_tags",
        (col("total") / n_pairs).alias("mean_surprise"),
        "max_surprise",
    )


def _compute_surprise_by_matrix(
    current_tags: DataFrame, history: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    cooccurrence = build_cooccurrence_matrix(
        vocabulary.pack(history, ADDRESS_DAY_KEY), vocabulary.n_bits
    )
    min_tag_counts = np.minimum.outer(cooccurrence.diagonal(), cooccurrence.diagonal())
    surprise = -np.log((cooccurrence + 1) / (min_tag_counts + 2))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PROFILES_PER_BATCH):
            yield _compute_batch_surprise(batch, surprise)

    schema = "ipid string, n_tags bigint, total double, max_surprise double"
    return vocabulary.pack(current_tags, ["ipid"]).mapInArrow(score_batches, schema)


def _compute_batch_surprise(
    batch: pa.RecordBatch, surprise: np.ndarray
) -> pa.RecordBatch:
    has_tag = unpack_bits(to_word_matrix(batch["bits"]))
    total, max_surprise = np.zeros((2, batch.num_rows))
    for code in np.flatnonzero(has_tag.any(axis=0)):
        row_idx = np.flatnonzero(has_tag[:, code])
        pair_scores = has_tag[row_idx, :code] * surprise[code, :code]
        total[row_idx] += pair_scores.sum(axis=1)
        max_surprise[row_idx] = np.maximum(
            max_surprise[row_idx], pair_scores.max(axis=1)
        )
    n_tags = has_tag.sum(axis=1, dtype=np.int64)
    return pa.record_batch(
        {
            "ipid": batch["ipid"],
            "n_tags": n_tags,
            "total": total,
            "max_surprise": max_surprise,
        }
    )


def _compute_surprise_by_joins(
    current_tags: DataFrame, history: DataFrame
) -> DataFrame:
    """Score pairs by class of tags with identical history. Pairs with an unseen tag get a constant score."""
    relevant_history = history.join(
        broadcast_if_small(current_tags.select("tagid").distinct()),
        "tagid",
        "left_semi",
    )
    classes = TagClasses.of(Baskets(relevant_history, ADDRESS_DAY_KEY))
    class_counts = materialize(
        current_tags.join(broadcast_if_small(classes.members), "tagid")
        .groupBy("ipid", "leader", "n_tag")
        .agg(count("*").alias("held"))
    )
    within_class = class_counts.filter("held > 1").selectExpr(
        "ipid", "held * (held - 1) div 2 AS n", "n_tag AS count_ab", "n_tag AS rarer"
    )
    cross_class = (
        self_join_pairs(class_counts, ["ipid"], struct("leader", "n_tag", "held"))
        .withColumns({"tag_a": col("a.leader"), "tag_b": col("b.leader")})
        .join(broadcast_if_small(classes.pairs), list(PAIR_COLUMNS), "left")
        .selectExpr(
            "ipid",
            "a.held * b.held",
            "coalesce(count_ab, 0)",
            "least(a.n_tag, b.n_tag)",
        )
    )
    surprise = -log((col("count_ab") + 1) / (col("rarer") + 2))
    total = F.sum(col("n") * surprise).alias("sum")
    max_surprise = F.max(surprise).alias("max")
    scores = (
        within_class.union(cross_class)
        .groupBy("ipid")
        .agg(F.sum("n").alias("n"), total, max_surprise)
    )
    basket_sizes = current_tags.groupBy("ipid").agg(count("*").alias("n_tags"))
    n_unseen = col("n_tags") * (col("n_tags") - 1) / 2 - col("n")
    return (
        basket_sizes.join(scores, "ipid", "left")
        .fillna(0)
        .withColumn("total", col("sum") + n_unseen * _UNSEEN_PAIR_SURPRISE)
        .withColumn(
            "max_surprise", greatest("max", when(n_unseen > 0, _UNSEEN_PAIR_SURPRISE))
        )
    )
