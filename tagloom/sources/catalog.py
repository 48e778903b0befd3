"""Register and look up tables in the Spark catalog, with or without a metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.functions.days import is_valid_day
from tagloom.sinks.external_table import parse_table_name
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import schemas
from tagloom.sources.tables import InputError, read_table


def list_databases(spark: SparkSession) -> list[str]:
    """List the database names in the catalog."""
    return sorted(row[0] for row in spark.sql("SHOW DATABASES").collect())


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the table names in a database, excluding temporary views."""
    if database.lower() not in list_databases(spark):
        raise InputError(f"the database {database} does not exist")
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def browse_catalog(
    spark: SparkSession, database: str | None = None, prefix: str = ""
) -> DataFrame:
    """List the tables and columns of one database, or of all databases starting with ``prefix``.

    This only reads metadata. An empty database yields one row with a null table name.
    """
    databases = [database.lower()] if database else list_databases(spark)
    rows = []
    for name in (name for name in databases if name.startswith(prefix.lower())):
        rows += [
            (
                name,
                table,
                spark.table(
                    f"{_quote_identifier(name)}.{_quote_identifier(table)}"
                ).columns,
            )
            for table in list_tables(spark, name)
        ] or [(name, None, None)]
    schema = "database_name string, table_name string, column_names array<string>"
    return spark.createDataFrame(rows, schema)


def read_tag_table(spark: SparkSession, table: str) -> DataFrame:
    """Read tags from ``database.table``. If it is missing, the error lists the available tables."""
    database, name = parse_table_name(table)
    available_tables = list_tables(spark, database)
    if name.lower() not in available_tables:
        raise InputError(
            f"the table {table} does not exist; {database} has {available_tables}"
        )
    return read_table(spark, table, schemas.TAGS)


def store_tag_table(tags: DataFrame, table: str, output: str) -> DataFrame:
    """Write the tag rows with a valid ``dt`` to a catalog table partitioned by day."""
    valid_df = tags.filter(is_valid_day(col("dt")))
    OutputTable(tags.sparkSession, output, "dt").replace(valid_df)
    return register_output(tags.sparkSession, output, table)


def register_output(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Register a job output as the external table ``database.table`` for SQL access.

    Later runs keep the table pointing at their current files.
    """
    OutputTable.open(spark, output).register(table)
    return spark.table(table)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
