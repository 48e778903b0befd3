"""Base class for streaming jobs: file source, checkpointing and run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagloom.files import Folder
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.sources.tables import read_file_stream

FILES_PER_BATCH = 1000

# Spark's checkpoint metadata holds the query id. A copy of it ties the tables to that query.
_CHECKPOINT_METADATA_FILE = "checkpoint/metadata"
_OWNER_QUERY_FILE = "_query.json"


class StreamJob(ABC):
    """Incrementally updates ``table`` from a folder of incoming files.

    The checkpoint and all tables are stored under ``output``; a job created with the same path
    resumes from them. Spark can replay the last batch on restart, so ``process`` must be idempotent.

    Batch ids are only unique within one checkpoint. To avoid mistaking new batches for replays, a
    job fails on startup if its tables were written under a different checkpoint.
    """

    schema: schemas.Schema
    table: OutputTable

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    def result(self) -> DataFrame:
        """Read the result table."""
        return self.table.read()

    def start(
        self,
        source: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``"1 hour"``, or else ``availableNow``."""
        folder = Folder(self.spark, self.output)
        if folder.exists(_OWNER_QUERY_FILE) and (
            not folder.exists(_CHECKPOINT_METADATA_FILE)
            or folder.read_text(_CHECKPOINT_METADATA_FILE)
            != folder.read_text(_OWNER_QUERY_FILE)
        ):
            raise ValueError(
                f"the tables in {self.output} belong to another checkpoint; "
                "restore that one, or rebuild them in a new output folder"
            )

        def record_owner_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if not folder.exists(_OWNER_QUERY_FILE):
                folder.create_text(
                    _OWNER_QUERY_FILE, folder.read_text(_CHECKPOINT_METADATA_FILE)
                )
            self.process(batch_df, batch_id)

        stream_df = self.prepare(
            read_file_stream(self.spark, source, self.schema, files_per_batch)
        )
        writer = stream_df.writeStream.foreachBatch(record_owner_and_process)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output}/checkpoint"
        )

    def catch_up(
        self, source: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(source, files_per_batch).awaitTermination()
        if not self.table.version:
            empty_df = self.spark.createDataFrame(
                [], schemas.to_ddl(self.schema)
            ).limit(0)
            self.process(self.prepare(empty_df), None)
        return self.result()

    def run_to_end(
        self, source: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Like ``catch_up``, but for a feed that will receive no more files."""
        return self.catch_up(source, files_per_batch)
