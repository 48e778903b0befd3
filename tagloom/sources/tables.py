"""Read input tables by path or catalog name, failing fast on missing columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.files import Folder
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.sources.schemas import Schema

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")


class InputError(ValueError):
    """An input table does not exist or is missing a required column."""


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet path, another job's output or a catalog table.

    A location with a slash or a ``.parquet`` suffix is a path; anything else, such as
    ``app.profile_tag_ip``, is a table name. Columns are cast to the declared types, so ``dt`` may
    be stored as a date and ``tagweight`` as a number.
    """
    try:
        df = _read_location(spark, location)
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            raise InputError(f"the table {location} does not exist") from None
        raise
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema if name.lower() not in available_columns]
    if missing_columns:
        raise InputError(
            f"the table {location} lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in schema.items()]
    )


def _read_location(spark: SparkSession, location: str) -> DataFrame:
    if location.endswith(".parquet"):
        return spark.read.parquet(location)
    if "/" not in location:
        return spark.table(location)
    output = OutputTable.open(spark, location)
    return output.read() if output.version else spark.read.parquet(location)


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a streaming DataFrame."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # The default maxFileAge skips files more than a week older than the latest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schemas.to_ddl(schema)).parquet(path)


@dataclass(frozen=True)
class InputTables:
    """The standard input tables, stored in one folder as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read the named table from the input folder."""
        return read_table(self.spark, self.path(name), schema)

    def tags(self) -> DataFrame:
        """Read the daily address tags."""
        return self.read("profile_tag_ip", schemas.TAGS)

    def tag_feed(self) -> DataFrame:
        """Read the daily tags with their ingestion times."""
        return self.read("profile_tag_ip", schemas.TAG_FEED)

    def entity_tags(self) -> DataFrame:
        """Read the undated address-tag pairs."""
        return self.read("entity_tags", schemas.ENTITY_TAGS)

    def index_records(self) -> DataFrame:
        """Read the documents queued for the search index."""
        return self.read("index_records", schemas.INDEX_RECORDS)

    def verdicts(self) -> DataFrame:
        """Read the analyst verdicts."""
        return self.read("ip_verdicts", schemas.VERDICTS)

    def address_ranges(self) -> DataFrame:
        """Read the address ranges."""
        return self.read("address_ranges", schemas.ADDRESS_RANGES)

    def scorecard(self) -> DataFrame:
        """Read the points per tag."""
        return self.read("scorecard", schemas.SCORECARD)

    def scorecard_revisions(self) -> DataFrame:
        """Read the adopted and proposed scorecard changes."""
        return self.read("scorecard_revisions", schemas.SCORECARD_REVISIONS)

    def segments(self) -> DataFrame:
        """Read the segment definitions (saved searches over tags)."""
        return self.read("tag_segments", schemas.SEGMENTS)
