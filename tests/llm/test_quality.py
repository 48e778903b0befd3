import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tagloom.llm.covariance import chi_square_quantile, fit_robust_covariance
from tagloom.llm.quality import BASE_STATISTICS, evaluate_quality
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    document,
    numbered,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_and_base_rules_on_edge_cases(spark):
    rows = make_edge_case_rows() + numbered(
        ["a b c a b", "c a b c", "a a a a", "<b> # & | $5 100% *"]
    )
    expected = [(row[0], *reference_statistics(row[1] or "")) for row in rows]
    result_df = evaluate_quality(corpus(spark, rows))
    # There are too few documents to estimate a covariance, so only the base rules apply.
    assert_rows_equal(
        result_df.select("doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance"),
        [(*row, not row[-1], None) for row in expected],
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_robust_covariance_tolerates_20_percent_clustered_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.8], [0.8, 1]]), 2: ([5, -3], [[4, -1], [-1, 1]])}
    rows = [(3, [0.0, 0.0])] * 10
    for group, (mean, covariance) in true_params.items():
        inliers = rng.multivariate_normal(mean, covariance, 2400)
        outliers = rng.normal(np.add(mean, [6, -7]), 0.2, (600, 2))
        rows += [(group, point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = make_df(spark, rows, "group long, point array<double>").coalesce(4)
    estimates = fit_robust_covariance(points_df, [1e-6, 1e-6]).collect()
    assert {row.group for row in estimates} == set(true_params)
    for row in estimates:
        mean, covariance = true_params[row.group]
        whitening_matrix = np.reshape(row.whitener, (2, 2))
        assert row.centre == pytest.approx(mean, abs=0.15)
        assert whitening_matrix @ covariance @ whitening_matrix.T == pytest.approx(
            np.eye(2), abs=0.2
        )


def test_detects_outliers_per_source(spark):
    rng = Random(0)

    def generate_prose():
        return generate_text(rng, rng.randint(60, 400))

    def generate_table_text():
        return generate_prose().replace(" ", " | ")

    cases = [
        *[(generate_prose(), "web", True) for _ in range(200)],
        *[(generate_table_text(), "web", False) for _ in range(20)],
        *[(generate_prose().upper(), "web", False) for _ in range(20)],
        *[(generate_table_text(), None, True) for _ in range(50)],
        (generate_prose(), None, False),
        (generate_prose(), "small", True),
        (generate_prose().upper().replace(" ", "!!! "), "small", False),
    ]
    rows = [
        document(n, text, "en", source) for n, (text, source, _) in enumerate(cases)
    ]
    result_df = evaluate_quality(corpus(spark, rows)).select("doc_id", "kept")
    assert_rows_equal(
        result_df, [(n, should_keep) for n, (*_, should_keep) in enumerate(cases)]
    )


def test_rare_language_falls_back_to_corpus_wide_estimate(spark):
    rng = Random(1)
    languages = ["en"] * 40 + ["es"] * 20 + [None] * 2
    rows = [
        document(n, generate_text(rng, 200, lang or "en"), lang)
        for n, lang in enumerate(languages)
    ]
    # Synthetic low-quality text: all caps with excessive punctuation.
    low_quality_doc = document(
        99, generate_text(rng, 200, "es").upper().replace(" ", "!!! "), "es"
    )
    result_df = evaluate_quality(corpus(spark, [*rows, low_quality_doc]))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "kept", "distance IS NOT NULL"),
        [*[(row[0], True, True) for row in rows], (99, False, True)],
    )
