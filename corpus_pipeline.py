"""Turn a raw corpus into packed training sequences.

The stages filter by language, remove near duplicates and benchmark contamination, redact PII and
pack the remaining documents. Each result is written as Parquet and read back as the next stage's
input, so executor loss recomputes at most part of one stage, and an interrupted run can be resumed.

Every stage except the last returns only the columns of ``documents``. Each accepts nulls in any
column, duplicate rows and empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagloom.llm import decontamination, language, pii, queries, simhash
from tagloom.llm.corpus import DOCUMENTS_SCHEMA
from tagloom.llm.pii_examples import generate_weak_labels
from tagloom.scratch import clear_scratch, scratch_path
from tagloom.session import build_session
from tagloom.sinks.output_table import OutputTable

COLUMNS = tuple(DOCUMENTS_SCHEMA)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled rows and drop documents that match none of them.

    Drops texts that are null, empty or contain no letters. ``lang`` is unchanged, even if null.
    """
    return language.filter_by_language(
        docs, language.train_language_models(docs), COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, COLUMNS, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark(spark, sf_dir), COLUMNS
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return pii.redact_personal_data(
        docs, pii.train_tagger(generate_weak_labels(docs)), COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a position in a sequence. A null text yields only its end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes a table named after it under ``output``, or under a new scratch directory.
    The ``pii`` table holds the final texts. Stages already completed in ``output`` are skipped.
    """
    output = output or scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        table = OutputTable(spark, f"{output}/{name}")
        if table.notes.get("source") != str(sf_dir):
            table.replace(stage(spark, docs, sf_dir), notes={"source": str(sf_dir)})
        docs = table.read()
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; a rerun continues there"
    )
    args = parser.parse_args()
    with build_session("tagloom-corpus") as spark:
        try:
            run(spark, args.data_dir, args.output)
        finally:
            clear_scratch()


if __name__ == "__main__":
    main()
