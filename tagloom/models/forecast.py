"""Predict the tags an IP address will acquire, based on tag co-occurrence.

A candidate tag's score is the sum of the smoothed rule confidences from each tag in the address's
history. Unscored tags and ties are ordered by popularity, then by name.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tagloom.algorithms.bitsets import Vocabulary, unpack_bits, to_word_matrix
from tagloom.algorithms.products import BASKETS_PER_BLOCK, build_cooccurrence_matrix
from tagloom.operators.baskets import Baskets
from tagloom.operators.tag_classes import TagClasses
from tagloom.scratch import broadcast_if_small, materialize
from tagloom.workers import split_batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Pseudocount added to the confidence denominator to reduce the influence of rare tags.
_CONFIDENCE_SMOOTHING = 5
# A pair seen on only one address is not evidence, and a scanner has nearly every tag.
_MIN_COOCCURRENCE = 2
# Scores are fixed-point (millionths), so their sums do not depend on summation order.
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class Forecast:
    """Scored predictions and a popularity baseline, each with ``ipid``, ``place`` and ``tagid``."""

    voted: DataFrame
    baseline: DataFrame


def forecast_tags(history: DataFrame, top_k: int = 5) -> Forecast:
    """Predict the ``top_k`` most likely unseen tags per address from historical address-tag pairs."""
    vocabulary = Vocabulary.of(history)
    if vocabulary is None:
        return _forecast_by_joins(materialize(history.distinct()), top_k)
    packed = materialize(vocabulary.pack(history, ["ipid"]))
    return _forecast_by_matrix(packed, vocabulary, top_k)


def count_hits(forecast: DataFrame, future_pairs: DataFrame) -> int:
    """Count the predicted address-tag pairs that appear in ``future_pairs``."""
    return forecast.join(future_pairs, ["ipid", "tagid"], "left_semi").count()


def _forecast_by_matrix(
    packed: DataFrame, vocabulary: Vocabulary, top_k: int
) -> Forecast:
    """Forecast over an integer-encoded vocabulary using one score matrix of at most 8 MiB."""
    cooccurrence = build_cooccurrence_matrix(packed, vocabulary.n_bits)
    tag_counts = cooccurrence.diagonal()
    by_popularity = np.argsort(-tag_counts, kind="stable")[: vocabulary.size]
    pair_counts = np.where(
        cooccurrence >= _MIN_COOCCURRENCE, cooccurrence - np.diag(tag_counts), 0
    )[:, by_popularity]
    scores = np.ceil(
        pair_counts * _VOTE_SCALE / (tag_counts[:, None] + _CONFIDENCE_SMOOTHING)
    )

    def predict(score_matrix: np.ndarray | None) -> DataFrame:
        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, BASKETS_PER_BLOCK):
                yield _top_unseen_tags_batch(batch, by_popularity, score_matrix, top_k)

        predictions = packed.mapInArrow(
            predict_batches, "ipid string, place int, code int"
        )
        return predictions.join(vocabulary.codes, "code").select(
            "ipid", "place", "tagid"
        )

    return Forecast(predict(scores), predict(None))


def _top_unseen_tags_batch(
    batch: pa.RecordBatch,
    candidates: np.ndarray,
    score_matrix: np.ndarray | None,
    top_k: int,
) -> pa.RecordBatch:
    """Return each address's top unseen tag codes, breaking ties by the order of ``candidates``."""
    has_tag = unpack_bits(to_word_matrix(batch["bits"]))
    scores = np.where(
        has_tag[:, candidates],
        -1,
        0 if score_matrix is None else has_tag.astype(float) @ score_matrix,
    )
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
    row_idx, rank_idx = np.nonzero(np.take_along_axis(scores, top_indices, axis=1) >= 0)
    return pa.record_batch(
        {
            "ipid": batch["ipid"].take(row_idx),
            "place": (rank_idx + 1).astype(np.int32),
            "code": candidates[top_indices[row_idx, rank_idx]].astype(np.int32),
        }
    )


def _forecast_by_joins(history: DataFrame, top_k: int) -> Forecast:
    tag_counts = materialize(history.groupBy("tagid").agg(count("*").alias("n_tag")))
    baseline = materialize(_most_popular_unseen_tags(history, tag_counts, top_k))
    scores = (
        _most_voted_unseen_tags(history, top_k)
        .unionByName(baseline.select("ipid", "tagid", lit(0).alias("votes")))
        .groupBy("ipid", "tagid")
        .agg(F.sum("votes").alias("votes"))
        .join(tag_counts, "tagid")
    )
    predictions = _top_k_per_address(
        scores, top_k, desc("votes"), desc("n_tag"), "tagid"
    )
    return Forecast(predictions, baseline)


def _most_voted_unseen_tags(history: DataFrame, top_k: int) -> DataFrame:
    """Return the score (``votes``) of each ``tagid`` that could rank in an ``ipid``'s ``top_k``.

    Tags in an equivalence class always co-occur, so they contribute and receive the same scores.
    A class's ``leader`` is its smallest tag ID, so only the first k tags of the top k classes qualify.
    """
    classes = TagClasses.of(Baskets(history), _MIN_COOCCURRENCE)
    class_sizes = broadcast_if_small(classes.members.groupBy("leader", "n_tag").count())
    score = col("count") * ceil(
        col("count_ab") * _VOTE_SCALE / (col("n_tag") + _CONFIDENCE_SMOOTHING)
    )
    pair_scores = (
        classes.pairs.toDF("leader", "other", "count_ab")
        .union(classes.pairs.select("tag_b", "tag_a", "count_ab"))
        .join(class_sizes, "leader")
        .select(
            col("leader").alias("tagid"),
            col("other").alias("leader"),
            score.alias("vote"),
        )
    )
    # The join fans out heavily, so Spark would choose too few partitions based on the input size.
    n_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = history.repartition(n_partitions, "ipid")
    score_window = Window.partitionBy("ipid").orderBy(
        desc("votes"), desc("n_tag"), "leader"
    )
    top_classes = (
        repartitioned.join(broadcast_if_small(pair_scores), "tagid")
        .groupBy("ipid", "leader")
        .agg(F.sum("vote").alias("votes"))
        .join(
            broadcast_if_small(history.withColumnRenamed("tagid", "leader")),
            ["ipid", "leader"],
            "anti",
        )
        .join(class_sizes, "leader")
        .withColumn("place", row_number().over(score_window))
        .filter(col("place") <= top_k)
    )
    member_rank = row_number().over(Window.partitionBy("leader").orderBy("tagid"))
    top_members = classes.members.withColumn("place", member_rank).filter(
        col("place") <= top_k
    )
    candidates = top_classes.join(
        broadcast_if_small(top_members.select("leader", "tagid")), "leader"
    )
    return candidates.select("ipid", "tagid", "votes")


def _most_popular_unseen_tags(
    history: DataFrame, tag_counts: DataFrame, top_k: int
) -> DataFrame:
    """Rank unseen tags by popularity. An address with n tags needs only the top n + ``top_k``."""
    basket_sizes = materialize(history.groupBy("ipid").count())
    max_basket_size = basket_sizes.agg(F.max("count")).first()[0] or 0
    popular_tags = _rank_by_popularity(tag_counts).filter(
        col("rank") <= max_basket_size + top_k
    )
    unseen_tags = (
        basket_sizes.select(
            "ipid", explode(sequence(lit(1), col("count") + top_k)).alias("rank")
        )
        .join(broadcast_if_small(popular_tags), "rank")
        .join(history, ["ipid", "tagid"], "left_anti")
    )
    return _top_k_per_address(unseen_tags, top_k, "rank")


def _rank_by_popularity(tag_counts: DataFrame) -> DataFrame:
    """Rank tags globally by adding each range partition's offset to its local row numbers."""
    sort_cols = [desc("n_tag"), asc("tagid")]
    partitioned = materialize(
        tag_counts.repartitionByRange(*sort_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = broadcast_if_small(
        partitioned.groupBy("part").count().select("part", offset.alias("before"))
    )
    local_rank = row_number().over(Window.partitionBy("part").orderBy(*sort_cols))
    return partitioned.join(offsets, "part").select(
        "tagid", (col("before") + local_rank).alias("rank")
    )


def _top_k_per_address(
    candidates: DataFrame, top_k: int, *sort_cols: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy("ipid").orderBy(*sort_cols))
    return candidates.select("ipid", rank.alias("place"), "tagid").filter(
        col("place") <= top_k
    )
