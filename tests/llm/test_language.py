import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tagloom.llm.corpus import DOCUMENTS_SCHEMA
from tagloom.llm.language import (
    extract_ngrams,
    identify_languages,
    filter_by_language,
    train_language_models,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    corpus,
    document,
    numbered,
    generate_text,
)
from tests.support import assert_rows_equal

ORDER = 3


def make_labelled_documents(seed, n_texts, n_words):
    rng = Random(seed)
    languages = [*SYLLABLES] * n_texts
    return [
        document(doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


TRAINING_DOCUMENTS = make_labelled_documents(1, 10, 100)


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [
        document(90, None),
        document(91, "zzz", None),
        document(92, "", "xx"),
    ]
    return train_language_models(
        corpus(spark, TRAINING_DOCUMENTS + TRAINING_DOCUMENTS[:3] + invalid_rows), ORDER
    )


def reference_ppm_bits(training_texts, text):
    """Compute the PPM code length in bits, byte by byte, using escape method C and exclusion."""
    counts = defaultdict(Counter)
    for training_text in training_texts:
        padded = b"\xff" * ORDER + training_text
        for i in range(ORDER, len(padded)):
            for length in range(ORDER + 1):
                counts[padded[i - length : i]][padded[i]] += 1
    bits, padded = 0, b"\xff" * ORDER + text
    for i in range(ORDER, len(padded)):
        excluded = set()
        for length in range(ORDER, -1, -1):
            if byte_counts := counts.get(padded[i - length : i]):
                total = len(byte_counts) + sum(
                    n for byte, n in byte_counts.items() if byte not in excluded
                )
                bits += math.log2(total / byte_counts.get(padded[i], len(byte_counts)))
                if padded[i] in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(models):
    texts = [
        b"",
        b"t",
        "thering zq 日本 schü".encode(),
        generate_text(Random(5), 40, "es").encode(),
    ]
    for column, lang in enumerate(models.trees):
        training_texts = [
            row[1].encode() for row in TRAINING_DOCUMENTS if row[2] == lang
        ]
        expected = [reference_ppm_bits(training_texts, text) for text in texts]
        assert models.code_lengths(texts)[:, column] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"", b"the", b"qth", b"###"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = np.array(
        [extract_ngrams([context + bytes([byte])], ORDER)[-1] for byte in range(256)]
    )
    assert np.exp2(-models.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_held_out_documents_ignoring_existing_labels(spark, models):
    rows = make_labelled_documents(2, 30, 8)
    mislabelled = [document(doc_id, text, "xx") for doc_id, text, *_ in rows]
    predictions = identify_languages(corpus(spark, mislabelled), models)
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(row[0], row[2]) for row in rows]
    )


def test_only_texts_without_letters_are_undetermined(spark, models):
    predictions = identify_languages(
        corpus(spark, make_edge_case_rows()), models, ["text", "score"]
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 < row.score <= 1 if has_letters else row.score == 0


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, models):
    valid_rows = make_labelled_documents(3, 3, 30)
    docs = corpus(
        spark,
        valid_rows + numbered([None, "", "12 34", "Это не тот язык, совсем нет."], 50),
    )
    assert_rows_equal(filter_by_language(docs, models, [*DOCUMENTS_SCHEMA]), valid_rows)


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    rows = make_labelled_documents(4, 60, 100) + [document(999, "solo " * 2000, "it")]
    models = train_language_models(corpus(spark, rows), 0, max_sample_bytes=16_000)
    assert set(models.trees) == {*SYLLABLES, "it"}
    assert all(2000 < models.trees[lang].n_bytes < 5000 for lang in SYLLABLES)


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    models = train_language_models(corpus(spark, []))
    docs = corpus(spark, numbered(["some words", "123"]))
    assert_rows_equal(
        identify_languages(docs, models), [(0, "und", 0.0, None), (1, "und", 0.0, None)]
    )
    assert_rows_equal(filter_by_language(docs, models, ["doc_id"]), [(0,)])
