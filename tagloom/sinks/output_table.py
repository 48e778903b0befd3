"""Versioned output tables with atomic commits that never delete files from earlier runs.

Spark writes every change to a new folder. A numbered manifest, written last, then maps each
partition to its current folders::

    scores/_manifests/000002.json
    scores/v000001-3f9c/tag_time=2020-06-06/part-....parquet
    scores/v000002-a41e/tag_time=2020-06-07/part-....parquet

Version folders are not named like partitions, so Spark fails instead of merging them when the
table root is read directly. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagloom.files import Folder
from tagloom.sinks.external_table import sync_external_table

_MANIFESTS_DIR = "_manifests"
_UNPARTITIONED_KEY = "all"
# By default a malformed record, or one with a string over 20 MB, would be read as a row of nulls.
_JSON_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    partition_column: str | None = None
    file_format: str = "parquet"
    writes: dict[str, list[str]] = field(default_factory=dict)
    last_write: str | None = None
    last_batch: int = -1
    notes: dict[str, str] = field(default_factory=dict)
    catalog_name: str | None = None


@dataclass(frozen=True)
class AppendResult:
    """The partitions appended to, the appended rows, and any rows already in those partitions."""

    partitions: list[str]
    rows: DataFrame
    earlier: DataFrame | None


class OutputTable:
    """A folder of Parquet, JSON-lines or text files, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str | None = None,
        file_format: str = "parquet",
        *,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.partition_column = partition_column
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._rows_per_file = rows_per_file
        self._manifest = manifest = _read_latest_manifest(self._folder)
        layout = (manifest.partition_column, manifest.file_format)
        if manifest.version and layout != (partition_column, file_format):
            raise ValueError(f"{path} already holds a table with another layout")

    @staticmethod
    def open(spark: SparkSession, path: str) -> OutputTable:
        """Open an existing table using the partition column and file format in its manifest."""
        manifest = _read_latest_manifest(Folder(spark, path))
        return OutputTable(spark, path, manifest.partition_column, manifest.file_format)

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._manifest.version

    @property
    def notes(self) -> dict[str, str]:
        """Custom metadata that writers committed with their data."""
        return self._manifest.notes

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch is already committed. Restarts replay only the last."""
        if batch_id is not None and batch_id < self._manifest.last_batch:
            raise ValueError(f"{self._folder.path} is ahead of the stream's checkpoint")
        return batch_id == self._manifest.last_batch

    def partitions(self) -> list[str]:
        """List the committed partitions, including empty ones."""
        return sorted(self._manifest.writes)

    def edition(self, partition: str) -> str:
        """Return the partition's version identifier, which changes on every write to it."""
        return max(self._manifest.writes.get(partition, []), default="")

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the current data folders of ``partitions`` (default: all) for external readers."""
        return [self._path(*part) for part in self._parts(partitions)]

    def unused_folders(self) -> list[str]:
        """List folders of replaced partitions and uncommitted writes, which can be cleaned up."""
        current, live_ids, candidates = (
            set(self.folders()),
            {write_id for _, write_id in self._parts()},
            [],
        )
        for write_id in self._folder.names():
            if write_id in live_ids:
                names = [name for name in self._folder.names(write_id) if "=" in name]
                candidates += [
                    self._folder.child(f"{write_id}/{name}") for name in names
                ]
            elif write_id.startswith("v") and write_id[1:7].isdigit():
                candidates.append(self._folder.child(write_id))
        return [folder for folder in candidates if folder not in current]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of ``partitions`` (default: all), unaffected by later writes."""
        return self._load(self._parts(partitions))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        batch_id: int | None = None,
        notes: dict[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read the written rows back.

        If ``partitions`` is given, overwrite only those and the partitions present in ``df``.
        """
        base_writes = (
            {}
            if partitions is None
            else self._manifest.writes | dict.fromkeys(partitions, [])
        )
        return self.read(self._write(df, base_writes, {}, batch_id, notes))

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame | None,
        partitions: list[str],
        *,
        batch_id: int | None = None,
    ) -> None:
        """Replace the rows in ``partitions`` that match ``keys`` (all rows if None) with ``df``."""
        if keys is not None and self._parts(partitions):
            df = df.unionByName(
                self.read(partitions).join(keys, keys.columns, "left_anti")
            )
        self.replace(df, partitions, batch_id=batch_id)

    def append(
        self,
        df: DataFrame,
        *,
        batch_id: int | None = None,
        notes: dict[str, str] | None = None,
    ) -> AppendResult:
        """Append ``df``. Replaying the last batch writes nothing and returns the same result."""
        if not self.has_batch(batch_id):
            self._write(
                df, self._manifest.writes, self._manifest.writes, batch_id, notes
            )
        added = [part for part in self._parts() if part[1] == self._manifest.last_write]
        partitions = [partition for partition, _ in added]
        existing = [part for part in self._parts(partitions) if part not in added]
        return AppendResult(
            partitions, self._load(added), self._load(existing) if existing else None
        )

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``database.table`` and sync it on later writes."""
        self._point_catalog(name)
        self._commit(catalog_name=name)

    def _parts(self, partitions: Iterable[str] | None = None) -> list[tuple[str, str]]:
        writes = self._manifest.writes
        selected = sorted(writes if partitions is None else set(partitions))
        return [
            (name, write_id) for name in selected for write_id in writes.get(name, [])
        ]

    def _path(self, partition: str, write_id: str) -> str:
        return self._folder.child(
            f"{write_id}/{self.partition_column or 'rows'}={partition}"
        )

    def _schema(self) -> StructType:
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return StructType.fromJson(self._manifest.schema)

    def _load(self, parts: list[tuple[str, str]]) -> DataFrame:
        schema = self._schema()
        if not parts:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        options = _JSON_READ_OPTIONS if self.file_format == "json" else {}
        reader = self.spark.read.options(basePath=self._folder.path, **options)
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        paths = [self._path(*part) for part in parts]
        return reader.load(paths, self.file_format, schema).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        base_writes: dict[str, list[str]],
        append_to: dict[str, list[str]],
        batch_id: int | None,
        notes: dict[str, str] | None,
    ) -> list[str]:
        """Commit ``df`` on top of the writes in ``append_to`` and return the partitions written."""
        write_id = self._folder.new_subfolder(f"v{self.version + 1:06d}-").name
        unpartitioned_path = self._path(_UNPARTITIONED_KEY, write_id)
        target = (
            self._folder.child(write_id)
            if self.partition_column
            else unpartitioned_path
        )
        writer = df.write.option("maxRecordsPerFile", self._rows_per_file)
        writer.save(target, self.file_format, partitionBy=self.partition_column)
        written = [
            name.partition("=")[2]
            for name in self._folder.names(write_id)
            if "=" in name
        ]
        if not written and any(
            old_id not in base_writes.get(name, []) for name, old_id in self._parts()
        ):
            # Without a marker file, a direct read would silently return the replaced rows.
            self._folder.create_text(f"{write_id}/no-rows", "")
        self._commit(
            schema=df.schema.toNullable().jsonValue(),
            partition_column=self.partition_column,
            file_format=self.file_format,
            writes=base_writes
            | {name: [*append_to.get(name, []), write_id] for name in written},
            last_write=write_id,
            last_batch=self._manifest.last_batch if batch_id is None else batch_id,
            notes=self.notes | (notes or {}),
        )
        name = self._manifest.catalog_name
        if name and self.spark.catalog.tableExists(name):
            self._point_catalog(name)
        return written

    def _commit(self, **changes) -> None:
        manifest = dataclasses.replace(
            self._manifest, version=self.version + 1, **changes
        )
        name = f"{_MANIFESTS_DIR}/{manifest.version:06d}.json"
        self._folder.create_text(name, json.dumps(dataclasses.asdict(manifest)))
        self._manifest = manifest

    def _point_catalog(self, name: str) -> None:
        schema = self._schema()
        folders = {part[0]: self._path(*part) for part in self._parts()}
        if len(folders) < len(self._parts()):
            raise ValueError(
                f"{self._folder.path} is appended to, which a catalog cannot follow"
            )
        root = (
            self._folder.path
            if self.partition_column
            else folders.pop(_UNPARTITIONED_KEY)
        )
        sync_external_table(
            self.spark,
            name,
            schema,
            self.file_format,
            root,
            self.partition_column,
            folders,
        )


def _read_latest_manifest(folder: Folder) -> _Manifest:
    names = [name for name in folder.names(_MANIFESTS_DIR) if name.endswith(".json")]
    if not names:
        return _Manifest()
    latest_name = max(names, key=lambda name: int(name.removesuffix(".json")))
    return _Manifest(**json.loads(folder.read_text(f"{_MANIFESTS_DIR}/{latest_name}")))
