"""Register existing folders as an external catalog table, without moving or deleting files."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_LAYOUT_PROPERTY = "tagloom.layout"


def parse_table_name(table: str) -> tuple[str, str]:
    """Validate and split ``database.table`` into identifiers that are safe to use in SQL."""
    match = re.fullmatch(r"(\w+)\.(\w+)", table, re.ASCII)
    if not match:
        raise ValueError(f"{table!r} is not a name of the form database.table")
    return match[1], match[2]


def sync_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    file_format: str,
    root: str,
    partition_column: str | None = None,
    folders: dict[str, str] | None = None,
) -> None:
    """Create or update an external table at ``root``, with any partition locations in ``folders``.

    If the layout is unchanged, the table is altered in place so that it stays available to readers.
    """
    database, name = parse_table_name(table)
    quoted_name = f"`{database}`.`{name}`"
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    layout = f"({schema.toNullable().toDDL()}) USING {file_format} {partition_clause}"

    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not external, so replacing it would lose its data"
            )
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect()).get(
                _LAYOUT_PROPERTY
            )
            == layout
        ):
            spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION :root", {"root": root})
        else:
            spark.sql(f"DROP TABLE {quoted_name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_name} {layout} LOCATION :root "
        f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)",
        {"root": root, "layout": layout},
    )
    if partition_column:
        _sync_partitions(spark, quoted_name, partition_column, folders)
    spark.catalog.refreshTable(table)


def _sync_partitions(
    spark: SparkSession, table: str, column: str, folders: dict
) -> None:
    existing = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    params, add_clauses, alter_clauses = {}, [], []
    for i, value in enumerate(sorted(existing | folders.keys())):
        # Spark binds positional parameters out of order when a statement adds several partitions.
        params |= {f"value{i}": value, f"folder{i}": folders.get(value)}
        partition = f"PARTITION ({column} = :value{i})"
        location = f"LOCATION :folder{i}"
        if value not in existing:
            add_clauses.append(f"{partition} {location}")
        elif value in folders:
            alter_clauses.append(f"{partition} SET {location}")
        else:
            alter_clauses.append(f"DROP {partition}")
    if add_clauses:
        alter_clauses.insert(0, f"ADD {' '.join(add_clauses)}")
    for clause in alter_clauses:
        clause_params = {name: params[name] for name in re.findall(r":(\w+)", clause)}
        spark.sql(f"ALTER TABLE {table} {clause}", clause_params)
