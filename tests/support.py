"""Helpers for building small tables and for comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout, suppress
from importlib import import_module
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.files import Folder
from tagloom.sources import schemas

# The four tokens score 5 + 12 + 9 + 2 points; the fifth adds 10.
FOUR_TOKENS = ["A11U001_001:1", "A11U004_007:1", "A11U005_002:1", "A11U007_005:1"]
FIVE_TOKENS = [*FOUR_TOKENS, "A10U009_001:1"]


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, using a tagloom schema or a DDL string."""
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), _to_struct_type(schema)
    )


def _to_struct_type(schema):
    return StructType.fromDDL(
        schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )


def rows_of(table):
    """Return the rows of a DataFrame or Arrow table as tuples in deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = in_order(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_alike, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _alike(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def run_sql(folder, statement):
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(statement))


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(result_df, folder, statement):
    """Assert that the column names, types and rows match the SQL statement's result."""
    actual = result_df.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert_rows_equal(actual, rows_of(expected))


def _kind(arrow_type):
    return (
        [_kind(arrow_type.value_type)]
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_before_finishing(monkeypatch, table, after=0):
    """Crash a job between writing and committing ``table``, once ``after`` writes have succeeded."""
    original_create_text = Folder.create_text
    attempts = count()

    def create_text_or_crash(folder, name, text):
        if folder.path.endswith(table) and next(attempts) == after:
            raise SimulatedCrash(f"stopped at {table}")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        patch.setattr(Folder, "create_text", create_text_or_crash)
        yield


def make_tag_rows(address, tokens, day="2020-06-07"):
    """Build tag table rows from ``tag:weight`` tokens; a bare tag gets a null weight."""
    parts = (token.partition(":") for token in tokens)
    return [
        (address, tag, weight if colon else None, day) for tag, colon, weight in parts
    ]


def collect_sets_by_key(pairs):
    """Group values into a set per key, ignoring null keys and values."""
    values_by_key = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            values_by_key[key].add(value)
    return dict(values_by_key)


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_current_lines(table):
    """Read the lines of an output table's current files without using Spark."""
    folders = [Path(folder.removeprefix("file:")) for folder in table.folders()]
    files = [file for folder in folders for file in folder.glob("part-*")]
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the size in bytes of any new shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in local_dirs:
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
