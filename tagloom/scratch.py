"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from tagloom.files import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Conservative size estimates per hash table entry and per field, excluding variable-length data.
_ENTRY_BYTES = 48
_FIELD_BYTES = 16
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType)

_created_folders: list[OwnedFolder] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder from ``spark.checkpoint.dir`` or the active checkpoint directory.

    Only local mode may leave both unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tagloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for use when no output path is specified."""
    return _create_scratch_folder(spark, label).path


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = Folder(spark, get_shared_folder(spark)).new_subfolder(f"{label}-")
    _created_folders.append(folder)
    return folder


def clear_scratch() -> None:
    """Remove the scratch folders created by this process."""
    while _created_folders:
        _created_folders.pop().remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives the planner accurate size statistics.

    A checkpoint from ``materialize`` inherits its plan's size estimate. Iterative self-joins square
    that estimate on every iteration, until planning takes longer than execution.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """Temporary table for long jobs whose intermediate results would not all fit on disk at once.

    The rows are written to the shared folder, and their shuffle files are cleaned up immediately.
    Call ``remove`` to delete the table once no downstream step reads it.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = _create_scratch_folder(spark, "step")
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            # Rows can be megabytes in size, so the writer must check the page size after each one.
            rows.write.option("parquet.page.size.row.check.min", 1).parquet(
                self._folder.path
            )
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def remove(self) -> None:
        """Delete the table's files."""
        self._folder.remove()


def fits_broadcast(n_rows: int, n_columns: int) -> bool:
    """Return whether a numeric table with these dimensions is small enough to broadcast."""
    return n_rows * (_ENTRY_BYTES + n_columns * _FIELD_BYTES) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the size limit.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side before
    choosing a broadcast. Above ``MAX_BROADCAST_BYTES`` the join shuffles both inputs directly, the
    plan shape that AQE needs to split skewed partitions. An empty input eliminates the join.
    """
    rows = materialize(rows)
    row_bytes = sum(map(_estimate_field_bytes, rows.schema), lit(_ENTRY_BYTES))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0]
    if total_bytes is None:
        return rows.limit(0)
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, _FIXED_WIDTH):
        return lit(_FIELD_BYTES)
    return coalesce(octet_length(col(field.name).cast("string")), lit(0)) + _FIELD_BYTES
