"""End-to-end tests for the built-in reports and the corpus pipeline."""

import os
import subprocess
import sys
import zlib
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tagloom.llm import queries
from tagloom.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from tagloom.scratch import as_scratch_table
from tests.llm import test_decontamination, test_packing, test_repeats, test_simhash
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    corpus,
    document,
    numbered,
    generate_text,
)
from tests.llm.test_quality import reference_statistics
from tests.llm.test_token_counts import library
from tests.support import make_arrow_table, assert_rows_equal, rows_of


def write_input_tables(folder, documents, benchmark):
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(benchmark, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return sorted(rows_of(pq.read_table(f"{folder}/documents.parquet")))


@pytest.mark.parametrize("report", [*queries.REPORTS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, tmp_path, report):
    assert report(spark, write_input_tables(tmp_path, [], [])).collect() == []


def test_cli_runs_without_package_installed_on_executors(folder, rows, tmp_path):
    script = f"import runpy, sys; sys.path.append({str(Path(__file__).parents[2])!r}); "
    script += "runpy.run_module('tagloom.llm', run_name='__main__')"
    command = [sys.executable, "-c", script, "repeated_passages", folder, "result"]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, timeout=600
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(rows)


def test_language_detection_accuracy_on_holdout_set(spark, folder, rows):
    predictions = sorted(queries.document_languages(spark, folder).collect())
    assert [pred.held_out for pred in predictions] == [
        zlib.crc32(b"%d" % row[0]) % 5 == 0 for row in rows
    ]
    is_correct = [
        pred.lang_pred == row[2]
        for pred, row in zip(predictions, rows)
        if pred.held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_quality_verdicts_match_labels(spark, data_root):
    folder = data_root / "sf0.01"
    verdicts_df = queries.quality_verdicts(spark, str(folder))
    documents = rows_of(pq.read_table(folder / "documents.parquet"))
    expected = [(row[0], *reference_statistics(row[1])) for row in documents]
    assert_rows_equal(verdicts_df.drop("kept", "distance"), expected)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.97


def test_fingerprints_are_hex_encoded(spark, folder, rows):
    expected = [
        (row[0], f"{fingerprint % 2**64:016x}", test_simhash.min_doc_id(group))
        for group in test_simhash.reference_groups(rows)
        for row, fingerprint in group
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)


def test_packed_piece_checksums_match_token_ids(spark, folder, rows):
    encoded_texts = test_packing.reference_token_ids(
        queries.PACKING_TOKENIZER, [row[1] for row in rows]
    )
    token_ids = {
        row[0]: np.array([*encoded, 2], "<u4")
        for row, encoded in zip(rows, encoded_texts)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, token_ids.values()))
    assert len({piece.sequence_id for piece in pieces}) <= n_tokens // 4096 + 2


def test_repeated_passage_digests(spark, folder, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_repeats.reference_removals(
            rows, 50
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_token_counts_and_over_limit_flag(spark, folder, rows):
    counts = [
        (row[0], len(row[1].encode()), len(library().encode(row[1]))) for row in rows
    ]
    assert_rows_equal(
        queries.document_tokens(spark, folder),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_license_report_includes_base_and_rule_labels(spark, tmp_path):
    texts = ["Under CC BY-NC; not released under the MIT license.", None]
    assert_rows_equal(
        queries.license_labels(
            spark, write_input_tables(tmp_path, numbered(texts), [])
        ),
        [
            (0, 10, 2, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 1 - 0.7 * 0.7 * 0.15),
            (1, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_benchmark_overlap_digests(spark, folder, rows):
    benchmark_items = rows_of(pq.read_table(f"{folder}/benchmark.parquet"))
    overlaps = [
        (row[0], *test_decontamination.reference_hits(row[1], benchmark_items))
        for row in rows
    ]
    expected = [
        (doc_id, n, len(hits), len(ids), digest(ids), bool(hits))
        for doc_id, n, hits, ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlap(spark, folder).drop("longest_match"), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, folder, name, stage):
    result_df = stage(spark, corpus(spark, make_edge_case_rows()), folder)
    assert name == "packing" or result_df.columns == list(DOCUMENTS_SCHEMA)
    assert (
        {-7}
        <= {row.doc_id for row in result_df.collect()}
        <= {row[0] for row in make_edge_case_rows()}
    )


def test_stage_outputs_are_correct_with_task_retries(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    rng = Random(0)
    clean_rows = numbered(generate_text(rng, 200) for _ in range(30))
    benchmark_text = generate_text(rng, 20)
    # The email address is synthetic.
    pii_text = generate_text(rng, 50) + " write to ann@example.org now"
    near_duplicate = f" {clean_rows[3][1]}\n"
    contaminated_text = f"{generate_text(rng, 90)} {benchmark_text}"
    dirty_rows = numbered(["1234 ???", near_duplicate, contaminated_text, pii_text], 50)
    sf_dir = write_input_tables(tmp_path, [], [("1", benchmark_text)])

    docs_df = corpus(spark, clean_rows + dirty_rows + clean_rows[:1])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
        docs_df = as_scratch_table(stage(spark, flaky_df, sf_dir))
        results.append(docs_df)
        docs_df = docs_df.withColumns({name: lit(0) for name in CONFLICTING_COLUMNS})

    redacted_row = document(53, pii_text.replace("ann@example.org", "[EMAIL]"))
    assert_rows_equal(results[0], clean_rows + dirty_rows[1:] + clean_rows[:1])
    assert_rows_equal(results[1], clean_rows + dirty_rows[2:])
    assert_rows_equal(results[2], clean_rows + dirty_rows[3:])
    assert_rows_equal(results[3], [*clean_rows, redacted_row])
    assert_rows_equal(
        results[4].select("doc_id"), [(row[0],) for row in [*clean_rows, redacted_row]]
    )
