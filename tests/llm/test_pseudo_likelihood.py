import math
import tracemalloc
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tagloom.llm import adam, pseudo_likelihood
from tagloom.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from tagloom.llm.subwords import CHUNK_BYTES, learn_vocabulary
from tagloom.llm.window_network import ForwardPass, init_weights
from tests.llm.corpora import make_edge_case_rows, corpus, numbered, generate_text
from tests.llm.gradients import assert_gradients, perturb_weights
from tests.support import assert_rows_equal, measure_shuffle_bytes

SMALL_TRAINING_CONFIG = TrainingConfig(n_classes=6, batch_size=64, learning_rate=0.01)


def counting(rng, n_words):
    """Generate sequentially numbered words, so that each is predictable from either neighbour."""
    start = rng.randrange(30)
    return [f"w{(start + step) % 30}" for step in range(n_words)]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = numbered(" ".join(counting(rng, 400)) for _ in range(300))
    return train_masked_model(
        corpus(spark, rows + numbered([None, ""], 500), 2), SMALL_TRAINING_CONFIG
    )


def test_softmax_is_normalized_and_gradients_match_finite_differences():
    weights = perturb_weights(init_weights(np.arange(1.0, 10).reshape(3, 3), 4, 3, 5))
    full_vocab_pass = ForwardPass(
        weights, np.tile([1, 9, 4, 4], (9, 1)), np.arange(9)[::-1]
    )
    assert np.exp(full_vocab_pass.log_probabilities).sum() == pytest.approx(1)

    rng = np.random.default_rng(1)
    examples = rng.integers(10, size=(20, 4)), rng.integers(9, size=20)
    gradients = ForwardPass(weights, *examples).gradients()
    assert_gradients(
        weights,
        gradients,
        lambda: -ForwardPass(weights, *examples).log_probabilities.mean(),
    )


@pytest.mark.parametrize("shift", [-300, 300])
def test_probabilities_and_gradients_are_stable_for_extreme_logits(shift):
    weights = perturb_weights(init_weights(np.arange(1.0, 13).reshape(4, 3), 4, 4, 5))
    rng = np.random.default_rng(1)
    examples = rng.integers(13, size=(256, 4)), rng.integers(9, size=256)
    shifted_weights = {
        name: value.astype(np.float32) for name, value in weights.items()
    }
    shifted_weights["class"][-1] += shift
    shifted_weights["member"][:, -1] += shift
    baseline_pass = ForwardPass(weights, *examples)
    shifted_pass = ForwardPass(shifted_weights, *examples)
    assert shifted_pass.log_probabilities == pytest.approx(
        baseline_pass.log_probabilities, abs=1e-3
    )
    for name, gradient in baseline_pass.gradients().items():
        assert shifted_pass.gradients(0.5)[name] == pytest.approx(
            gradient / 2, abs=1e-4
        )
    assert_gradients(
        weights,
        baseline_pass.gradients(),
        lambda: -ForwardPass(weights, *examples).log_probabilities.mean(),
    )


def test_training_step_keeps_one_softmax_matrix_in_memory():
    weights = init_weights(np.ones((4, 1000)), 4, 4, 4)
    rng = np.random.default_rng(0)
    examples = rng.integers(4000, size=(1024, 4)), rng.integers(4000, size=1024)
    tracemalloc.start()
    try:
        ForwardPass(weights, *examples).gradients()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * 1024 * 1000 * 4


def test_blocked_adam_matches_adam():
    rng = np.random.default_rng(0)
    adam_weights, blocked_weights = (
        {"cells": np.ones((300, 250), np.float32)} for _ in range(2)
    )
    optimizers = adam.Adam(adam_weights), adam.BlockedAdam(blocked_weights)
    scales = np.append(np.logspace(-9, 0, 249), 0)
    for _ in range(70):
        gradient = (rng.normal(size=(300, 250)) * scales).astype(np.float32)
        for optimizer in optimizers:
            optimizer.step({"cells": gradient}, 0.01)
    np.testing.assert_allclose(
        blocked_weights["cells"], adam_weights["cells"], rtol=1e-5
    )


def test_perplexity_increases_from_held_out_to_shuffled_to_random_text(spark, model):
    rng = Random(1)
    words = counting(rng, 200)
    noise = [f"{rng.getrandbits(40):x}" for _ in words]
    texts = map(" ".join, [words, rng.sample(words, len(words)), noise])
    scored = score_documents(corpus(spark, numbered(texts)), model)
    fluent, shuffled, noisy = sorted(scored.collect())
    assert fluent.perplexity < 3 and 30 < shuffled.perplexity < noisy.perplexity
    assert (fluent.n_unknown, noisy.n_unknown) == (0, 200)


def test_score_sums_conditional_token_log_probabilities(spark, model):
    subwords = [*(bytes([code]) for code in range(256)), *model.units.pieces]
    vocabulary = [*subwords, *model.units.words.to_pylist()]
    subword_to_id = {subword: token_id for token_id, subword in enumerate(subwords)}
    word_to_id = {
        word: token_id
        for token_id, word in enumerate(vocabulary)
        if token_id >= len(subwords)
    }
    padding = [len(model.weights["embedding"]) - 1] * 2

    def encode_subwords(word):
        for start in range(0, len(word), CHUNK_BYTES):
            remaining = word[start : start + CHUNK_BYTES]
            while remaining:
                match_length = max(
                    n
                    for n in range(1, len(remaining) + 1)
                    if remaining[:n] in subword_to_id
                )
                yield subword_to_id[remaining[:match_length]]
                remaining = remaining[match_length:]

    def compute_reference_score(text):
        words = [word + b" " for word in (text or "").encode().lower().split()]
        token_ids = [
            token_id
            for word in words
            for token_id in (
                [word_to_id[word]] if word in word_to_id else encode_subwords(word)
            )
        ]
        assert b"".join(vocabulary[token_id] for token_id in token_ids) == b"".join(
            words
        )
        padded_ids = np.array(padding + token_ids + padding)
        log_likelihood = 0.0
        for i in range(2, len(token_ids) + 2):
            context = padded_ids[None, [i - 2, i - 1, i + 1, i + 2]]
            log_likelihood += ForwardPass(
                model.weights, context, padded_ids[[i]]
            ).log_probabilities[0]
        return len(words), log_likelihood

    scored = score_documents(
        corpus(spark, make_edge_case_rows()), model, ["text"]
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    for row in scored:
        assert (row.n_tokens, row.log_likelihood) == pytest.approx(
            compute_reference_score(row.text), rel=1e-5
        )
        assert math.isfinite(row.perplexity) if row.n_tokens else row.perplexity is None


def test_rare_words_are_predicted_from_their_context(spark):
    rng = Random(2)
    rare_successors = {f"w{i}": f"{chr(ord('a') + i) * 2}" for i in range(12)}
    common_words = [f"w{i}" for i in range(SMALL_TRAINING_CONFIG.n_classes**2)]

    def make_sentence(bigrams):
        return " ".join(f"{word} {successor}" for word, successor in bigrams)

    def make_shuffled_text():
        pairs = [(word, "") for word in common_words[12:] * 2] + [
            *rare_successors.items()
        ]
        return (
            make_sentence(rng.sample(pairs, len(pairs)))
            + " "
            + " ".join(rare_successors)
        )

    docs = corpus(spark, numbered(make_shuffled_text() for _ in range(400)), 1)
    model = train_masked_model(docs, SMALL_TRAINING_CONFIG)
    texts = [
        make_sentence(rare_successors.items()),
        make_sentence(zip(rare_successors, reversed(rare_successors.values()))),
    ]
    _, n_unknown, (original_score, swapped_score) = model.score(
        [text.encode() for text in texts]
    )
    assert original_score > swapped_score + len(rare_successors)
    assert n_unknown.tolist() == [0, 0]


def test_training_covers_every_position(spark):
    # A word's embedding is updated only if the other word in its text is a prediction target.
    docs = corpus(spark, numbered(f"left{n} right{n}" for n in range(18)), 1)
    trained = train_masked_model(
        docs.unionAll(docs), replace(SMALL_TRAINING_CONFIG, batch_size=1, averagings=1)
    )
    untrained = train_masked_model(
        docs, replace(SMALL_TRAINING_CONFIG, learning_rate=0, averagings=1)
    )
    embedding_deltas = abs(
        trained.weights["embedding"] - untrained.weights["embedding"]
    ).max(axis=1)
    assert (embedding_deltas[: len(trained.units)][-36:] > 1e-3).all()


def test_weight_averaging_has_low_shuffle_overhead(spark):
    n_tasks, config = 4, TrainingConfig(averagings=1)
    docs = spark.range(0, 400, 1, n_tasks).selectExpr(
        "concat('left', id, ' right', id) AS text"
    )
    trained, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: train_masked_model(docs, config)
    )
    assert (
        0
        < shuffle_bytes
        < 1.25 * n_tasks * sum(value.nbytes for value in trained.weights.values())
    )


def test_average_is_weighted_by_task_token_count(spark, model):
    rng = Random(4)
    short_docs, long_docs, empty_docs = (
        corpus(spark, numbered([" ".join(counting(rng, n_words))]), 2).select("text")
        for n_words in (100, 300, 0)
    )
    short_weights, long_weights, combined_weights = (
        pseudo_likelihood._train_and_average(
            model, texts, SMALL_TRAINING_CONFIG
        ).weights
        for texts in (
            short_docs,
            long_docs,
            short_docs.unionAll(long_docs).unionAll(empty_docs),
        )
    )
    for name, value in combined_weights.items():
        expected = (
            short_weights[name].astype(float) + 3 * long_weights[name].astype(float)
        ) / 4
        np.testing.assert_array_equal(value, expected.astype(np.float32), strict=True)


def test_vocabulary_ignores_duplicate_documents(spark):
    rng = Random(3)
    texts = [generate_text(rng, 100) for _ in range(5)]
    (vocab, counts), (vocab_with_duplicates, counts_with_duplicates) = (
        learn_vocabulary(corpus(spark, numbered(input_texts)).select("text"), 20, 50)
        for input_texts in (texts, texts + texts[:1] * 30)
    )
    assert (vocab.words, vocab.pieces) == (
        vocab_with_duplicates.words,
        vocab_with_duplicates.pieces,
    )
    assert counts.tolist() == counts_with_duplicates.tolist()
    token_lengths = [1] * 256 + [*map(len, [*vocab.pieces, *vocab.words.to_pylist()])]
    assert counts @ token_lengths == sum(
        len(word) + 1 for text in texts for word in text.split()
    )


def test_corpus_without_words_produces_usable_model(spark):
    docs = corpus(spark, numbered([None, " "]))
    scored = score_documents(docs, train_masked_model(docs, SMALL_TRAINING_CONFIG))
    assert_rows_equal(scored, [(0, 0, 0, 0.0, None), (1, 0, 0, 0.0, None)])
