"""Score documents by pseudo-likelihood under a masked language model trained on the corpus.

Tokens are words split on ASCII whitespace, with A to Z lowercased, and each is encoded as one or
more subwords. A document's score is the sum of the log-probabilities of its subwords, each given
its left and right context, so even the rarest word is predicted in context.

Subwords are counted over the whole corpus, and every document is used for training. Each task
updates the current weights on its own partition, and Spark averages the resulting weights.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, least, lit, pmod, when, xxhash64

from tagloom.llm.adam import BlockedAdam, Weights
from tagloom.llm.arrays import bounds_to_segment_ids, segment_sums
from tagloom.llm.corpus import CachedBroadcast, annotate, iter_text_slices
from tagloom.llm.subwords import SubwordVocabulary, learn_vocabulary
from tagloom.llm.window_network import ForwardPass, init_weights
from tagloom.llm.words import WHITESPACE_LOWERCASE_TABLE, WordBuffer
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_SCORING_BATCH_SIZE = 1536
_BLOCK_CELLS = 512
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The vocabulary contains all bytes, ``n_classes ** 2`` whole words, and as many word pieces.
    """

    n_classes: int = 64
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    averagings: int = 3
    batch_size: int = 2048
    learning_rate: float = 0.005


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: vocabulary, mask of subwords unseen in training, and weights."""

    units: SubwordVocabulary
    unseen: np.ndarray
    reach: int
    weights: Weights

    def neighbours(self, targets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each subword's context window, padded at the text boundaries in ``bounds``."""
        positions = np.arange(len(targets)) + self.reach * (
            bounds_to_segment_ids(bounds) + 1
        )
        pad_id = len(self.weights["embedding"]) - 1
        padded = np.full(len(targets) + self.reach * len(bounds), pad_id, np.int32)
        padded[positions] = targets
        n_windows = max(len(padded) - 2 * self.reach, 0)
        shifted = [
            padded[i : i + n_windows]
            for i in range(2 * self.reach + 1)
            if i != self.reach
        ]
        return np.column_stack(shifted).take(positions - self.reach, axis=0)

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token count, unknown token count and pseudo-log-likelihood of each text."""
        words = WordBuffer.of(texts, WHITESPACE_LOWERCASE_TABLE)
        targets, word_bounds = self.units.split(words)
        text_bounds = word_bounds[words.bounds]
        contexts = self.neighbours(targets, text_bounds)
        log_probs = np.empty(len(targets))
        # Sort by class so that most batches need the weights of only one class.
        classes = (targets // self.weights["member"].shape[2]).astype(np.int16)
        order = classes.argsort(kind="stable")
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch_indices = order[start : start + _SCORING_BATCH_SIZE]
            examples = contexts.take(batch_indices, axis=0), targets.take(batch_indices)
            log_probs[batch_indices] = ForwardPass(
                self.weights, *examples
            ).log_probabilities
        n_unknown = segment_sums(
            segment_sums(self.unseen[targets], word_bounds) > 0, words.bounds
        )
        return [words.counts(), n_unknown, segment_sums(log_probs, text_bounds, float)]


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train for one epoch, masking and predicting every subword once.

    Training is deterministic for the same data and partitioning, even with task retries. Null and
    empty texts have no effect. If the corpus has no words, all subwords are equally likely.
    """
    texts_df = docs.select(col("text").cast("string"))
    model = _init_unigram_model(texts_df, config)
    assigned_round = pmod(xxhash64("text"), lit(config.averagings))
    for round_idx in range(config.averagings):
        model = _train_and_average(
            model, texts_df.filter(assigned_round == round_idx), config
        )
    return model


def _init_unigram_model(texts_df: DataFrame, config: TrainingConfig) -> MaskedModel:
    vocabulary, counts = learn_vocabulary(
        texts_df, config.n_classes**2, config.n_classes**2
    )
    padded_counts = np.pad(counts, (0, -len(counts) % config.n_classes))
    weights = init_weights(
        padded_counts.reshape(config.n_classes, -1) + 0.5,
        2 * config.reach,
        config.embedding_size,
        config.hidden_size,
    )
    return MaskedModel(vocabulary, counts == 0, config.reach, weights)


def _train_and_average(
    model: MaskedModel, texts_df: DataFrame, config: TrainingConfig
) -> MaskedModel:
    """Train one model replica per partition and average them, weighted by subword count."""
    broadcast_model = CachedBroadcast(texts_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {
            name: value.copy() for name, value in broadcast_model.get().weights.items()
        }
        optimizer, n_masked = BlockedAdam(weights), 0
        for _, bodies in iter_text_slices(batches):
            words = WordBuffer.of(bodies, WHITESPACE_LOWERCASE_TABLE)
            targets, word_bounds = broadcast_model.get().units.split(words)
            contexts = broadcast_model.get().neighbours(
                targets, word_bounds[words.bounds]
            )
            rng = np.random.default_rng(xxhash.xxh64_intdigest(words.data))
            shuffled_indices = rng.permutation(len(targets))
            for start in range(0, len(shuffled_indices), config.batch_size):
                batch_indices = shuffled_indices[start : start + config.batch_size]
                examples = contexts.take(batch_indices, axis=0), targets.take(
                    batch_indices
                )
                batch_fraction = len(batch_indices) / config.batch_size
                lr = config.learning_rate
                optimizer.step(
                    ForwardPass(weights, *examples).gradients(batch_fraction), lr
                )
            n_masked += len(shuffled_indices)
        if n_masked:
            yield _weights_to_blocks(weights, n_masked)

    replicas_df = texts_df.mapInArrow(
        train_partition, "block long, n_masked long, cells binary"
    )
    averaged_df = replicas_df.repartition("block").mapInArrow(
        _average_blocks, "block long, cells binary"
    )
    blocks = averaged_df.toArrow().sort_by("block")["cells"].to_pylist()
    if not blocks:
        return model
    split_indices = np.cumsum([value.size for value in model.weights.values()])
    parts = np.split(np.frombuffer(b"".join(blocks), np.float32), split_indices)
    averaged_weights = {
        name: part.reshape(value.shape).astype(value.dtype)
        for (name, value), part in zip(model.weights.items(), parts)
    }
    return replace(model, weights=averaged_weights)


def _weights_to_blocks(weights: Weights, n_masked: int) -> pa.RecordBatch:
    """Serialize a replica's weights as one block per row, since shuffle cost is mostly per row."""
    flat_weights = np.concatenate([*map(np.ravel, weights.values())], dtype=np.float32)
    blocks = [
        flat_weights[i : i + _BLOCK_CELLS].tobytes()
        for i in range(0, len(flat_weights), _BLOCK_CELLS)
    ]
    return pa.record_batch(
        {
            "block": range(len(blocks)),
            "n_masked": [n_masked] * len(blocks),
            "cells": blocks,
        }
    )


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each block's weighted mean. Running sums keep memory independent of replica count."""
    weighted_sums = defaultdict(float)
    counts = defaultdict(int)
    for batch in batches:
        for block, n_masked, weight_bytes in zip(*batch.to_pydict().values()):
            weighted_sums[block] += n_masked * np.frombuffer(
                weight_bytes, np.float32
            ).astype(float)
            counts[block] += n_masked
    if weighted_sums:
        means = [
            (weighted_sums[block] / counts[block]).astype(np.float32).tobytes()
            for block in weighted_sums
        ]
        yield pa.record_batch({"block": list(weighted_sums), "cells": means})


def score_documents(
    docs: DataFrame, model: MaskedModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_tokens``, ``n_unknown``, ``log_likelihood`` and ``perplexity``.

    ``log_likelihood`` is the pseudo-log-likelihood (natural log) of the whole text. ``perplexity``
    is per token, with lower values indicating text more similar to the corpus, and is capped to
    avoid overflow. Text that is null or has no words gets log-likelihood 0 and null perplexity.
    ``n_unknown`` counts tokens containing a subword unseen in training; these are scored normally.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    schema = "n_tokens long, n_unknown long, log_likelihood double"
    scored_df = annotate(
        docs, lambda texts: broadcast_model.get().score(texts), schema, keep_cols
    )
    log_perplexity = least(-col("log_likelihood") / col("n_tokens"), lit(_MAX_EXPONENT))
    return scored_df.withColumn(
        "perplexity", when(col("n_tokens") > 0, exp(log_perplexity))
    )
