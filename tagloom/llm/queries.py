"""Predefined corpus reports over a folder containing the ``documents`` and ``benchmark`` tables.

Each report applies one operator to the whole table. Large outputs, such as texts and token ids, are
reduced to counts and digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tagloom.llm import (
    decontamination,
    language,
    licenses,
    packing,
    pii,
    pseudo_likelihood,
    quality,
    repeats,
    simhash,
    token_counts,
)
from tagloom.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from tagloom.llm.pii_examples import generate_weak_labels
from tagloom.llm.pii_patterns import PATTERN_KINDS
from tagloom.sources.tables import InputTables

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus from the ``documents`` table."""
    return InputTables(spark, folder).read("documents", DOCUMENTS_SCHEMA)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must not appear in the corpus."""
    return InputTables(spark, folder).read("benchmark", BENCHMARK_SCHEMA)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out split.

    Rows with a null id belong to neither the training split nor the held-out split.
    """
    docs = read_documents(spark, folder)
    models = language.train_language_models(docs.filter(~is_held_out()))
    held_out = coalesce(is_held_out(), lit(False)).alias("held_out")
    predictions = language.identify_languages(docs, models)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it is typical of its language and source."""
    results = quality.evaluate_quality(read_documents(spark, folder))
    return results.select(
        "doc_id", *quality.BASE_STATISTICS, "base_failed", "kept", "distance"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    docs = read_documents(spark, folder)
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, path, END_OF_DOCUMENT, CONTEXT_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(pieces, CONTEXT_TOKENS)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for the whole corpus."""
    return build_packing_plan(read_documents(spark, folder), tokenizer_dir)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_documents(spark, folder)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_model(docs)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII pattern matches as counts and a digest, and all spans as text."""

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter("pattern_spans", lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    def format_spans(column: str) -> Column:
        formatted = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_documents(spark, folder)
    return pii.find_personal_data(
        docs, pii.train_tagger(generate_weak_labels(docs))
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document, and hash the remainder."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda total, span: total + span.end - span.start
    )
    return repeats.remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context length."""
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(read_documents(spark, folder), path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions a common license, along with all rule-based labels."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "detections.label")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and with which items."""
    docs = read_documents(spark, folder)
    benchmark = read_benchmark(spark, folder)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
        "longest_match",
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")


REPORTS = (
    document_languages,
    quality_verdicts,
    simhash_groups,
    packed_pieces,
    document_likelihoods,
    personal_data,
    repeated_passages,
    document_tokens,
    license_labels,
    benchmark_overlap,
)
