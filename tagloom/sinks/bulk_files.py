"""Read and write bulk files, each a request body for a search service's bulk endpoint."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
)

from tagloom.functions.documents import bulk_action_line, replace_newlines
from tagloom.sinks.output_table import OutputTable
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ACTIONS_PER_FILE = 5000
MAX_BULK_BYTES = 5 * 1024 * 1024


def bulk_file_table(
    spark: SparkSession, path: str, day_column: str | None = None
) -> OutputTable:
    """Return an output table that writes each row from ``as_bulk_files`` to a separate file."""
    return OutputTable(spark, path, day_column, "text", rows_per_file=1)


def as_bulk_files(entries_df: DataFrame) -> DataFrame:
    """Batch the entries in the first column into size-limited request bodies, without a shuffle.

    Entries are batched together only if their other columns match. An oversized entry gets its
    own body.
    """
    max_actions = ACTIONS_PER_FILE
    max_bytes = MAX_BULK_BYTES
    entry_col, *group_cols = columns = entries_df.columns

    def build_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_key, rows in groupby(as_tuples(batches), lambda row: row[1:]):
            for chunk in chunk_rows(rows, max_actions, max_bytes):
                # Strip the trailing newline, since the text writer appends one.
                body = b"".join(row[0] for row in chunk)[:-1]
                yield pa.record_batch(
                    [[value] for value in (body, *group_key)], columns
                )

    df = entries_df.withColumn(entry_col, concat(entry_col, lit("\n")).cast("binary"))
    df = df.sortWithinPartitions(*group_cols) if group_cols else df
    return df.mapInArrow(build_bodies, df.schema).withColumn(
        entry_col, col(entry_col).cast("string")
    )


def as_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert Arrow record batches to row tuples, one batch at a time."""
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def chunk_rows(
    rows: Iterable[tuple], max_rows: int, max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield chunks of consecutive rows, limited by row count and total bytes in the first field."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        if chunk and (len(chunk) == max_rows or chunk_bytes + len(row[0]) > max_bytes):
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(row)
        chunk_bytes += len(row[0])
    if chunk:
        yield chunk


def build_bulk_entry(index: str, doc_id: Column, doc: Column) -> Column:
    """Concatenate the action and document lines so that they are never split across files."""
    return concat(bulk_action_line(index, doc_id), lit("\n"), replace_newlines(doc))


def parse_bulk_items(body: Column) -> Column:
    """Parse a bulk request body into an array of structs with ``action`` and ``doc`` fields."""
    entries = regexp_extract_all(body, lit(r"([^\n]*\n[^\n]*)\n"))
    return transform(
        entries,
        lambda entry: struct(
            substring_index(entry, "\n", 1).alias("action"),
            substring_index(entry, "\n", -1).alias("doc"),
        ),
    )


def read_bulk_files(table: OutputTable) -> DataFrame:
    """Read the ``action`` and ``doc`` of every index action in the table's current files."""
    bodies_df = table.spark.read.text(table.folders(), wholetext=True)
    return bodies_df.select(inline(parse_bulk_items(col("value"))))
