"""Tests for input tables, the catalog, output tables and intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat

from tagloom import scratch
from tagloom.operators.slices import on_day
from tagloom.sinks.keyed_table import HashPartitionedTable
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import catalog, schemas
from tagloom.sources.tables import InputError, read_table
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    session_settings,
    stop_before_finishing,
)

MONDAY, TUESDAY = "2020-06-01", "2020-06-02"
COLUMNS = {"dt": "string", "n": "bigint"}


@pytest.fixture
def table(spark, output):
    output_table = OutputTable(spark, output, "dt")
    output_table.replace(make_df(spark, [(MONDAY, 1), (TUESDAY, 2)], COLUMNS))
    return output_table


def test_partition_overwrite_preserves_other_partitions_and_snapshots(
    spark, table, output
):
    snapshot_df = table.read()
    monday_folders = table.folders([MONDAY])
    table.replace(make_df(spark, [(TUESDAY, 3)], COLUMNS), [TUESDAY])
    assert_rows_equal(read_table(spark, output, COLUMNS), [(MONDAY, 1), (TUESDAY, 3)])
    assert_rows_equal(snapshot_df, [(MONDAY, 1), (TUESDAY, 2)])
    assert table.folders([MONDAY]) == monday_folders


def test_partition_can_be_overwritten_with_empty_dataframe(spark, table):
    table.replace(make_df(spark, [], COLUMNS), [TUESDAY])
    assert_rows_equal(table.read(), [(MONDAY, 1)])
    assert table.partitions() == [MONDAY, TUESDAY]


def test_uncommitted_write_is_not_visible(spark, table, output, monkeypatch):
    with stop_before_finishing(monkeypatch, output):
        table.replace(make_df(spark, [(MONDAY, 9)], COLUMNS))
    reopened = OutputTable.open(spark, output)
    assert_rows_equal(reopened.read(), [(MONDAY, 1), (TUESDAY, 2)])
    assert len(reopened.unused_folders()) == 1


def test_stale_writer_cannot_overwrite_newer_commit(spark, table, output):
    OutputTable.open(spark, output).replace(make_df(spark, [(MONDAY, 5)], COLUMNS))
    with pytest.raises(FileExistsError):
        table.replace(make_df(spark, [(TUESDAY, 6)], COLUMNS), [TUESDAY])
    assert_rows_equal(OutputTable.open(spark, output).read(), [(MONDAY, 5)])


def test_large_json_value_is_not_truncated(spark, output):
    df = spark.range(1).select(
        repeat(col("id").cast("string"), 21_000_000).alias("text")
    )
    stored_df = OutputTable(spark, output, file_format="json").replace(df)
    assert stored_df.select(length("text")).collect() == [(21_000_000,)]


def test_table_rejects_layout_change(spark, table, output):
    with pytest.raises(ValueError, match="another layout"):
        OutputTable(spark, output, file_format="json")


@pytest.mark.parametrize(("file_format", "column"), [("parquet", "dt"), ("text", None)])
def test_direct_read_fails_instead_of_returning_duplicates(
    spark, output, file_format, column
):
    df = make_df(spark, [("x", MONDAY)], "value string, dt string").drop(
        *[] if column else ["dt"]
    )
    output_table = OutputTable(spark, output, column, file_format)
    output_table.replace(df)
    assert spark.read.load(output, file_format).count() == 1
    output_table.replace(df)
    with pytest.raises(Exception, match="Conflicting directory structures"):
        spark.read.load(output, file_format).count()


def test_direct_read_fails_after_partition_is_emptied(spark, table, output):
    table.replace(make_df(spark, [], COLUMNS), [TUESDAY])
    with pytest.raises(Exception, match="Conflicting directory structures"):
        spark.read.parquet(output).count()


def test_overwritten_partitions_are_listed_for_cleanup(spark, table):
    old_folders = table.folders([TUESDAY])
    table.replace(make_df(spark, [(TUESDAY, 3)], COLUMNS), [TUESDAY])
    assert table.unused_folders() == old_folders


def test_append_is_idempotent_and_rejects_older_batch_id(spark, table):
    df = make_df(spark, [(MONDAY, 10)], COLUMNS)
    for batch_id in [0, 0, 1, 1]:
        table.append(df, batch_id=batch_id)
    assert_rows_equal(
        table.read(), [(MONDAY, 1), (MONDAY, 10), (MONDAY, 10), (TUESDAY, 2)]
    )
    with pytest.raises(ValueError, match="ahead of the stream's checkpoint"):
        table.append(df, batch_id=0)


def test_upsert_rewrites_only_affected_bucket(spark, output):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    HashPartitionedTable(spark, output, "id").merge(
        spark.range(100).selectExpr("id", "1L AS n"), sum_by_id
    )
    old_folders = set(OutputTable.open(spark, output).folders())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        for _ in range(2):
            update_df = make_df(spark, [(7, 5)], "id long, n long")
            HashPartitionedTable(spark, output, "id").merge(
                update_df, sum_by_id, batch_id=0
            )
    reopened = OutputTable.open(spark, output)
    assert len(old_folders) == 8 and len(old_folders - set(reopened.folders())) == 1
    assert_rows_equal(
        reopened.read().drop("bucket"), [(n, 6 if n == 7 else 1) for n in range(100)]
    )


def test_input_error_names_missing_tables_and_columns(spark, table, output):
    for location in (f"{output}-absent", "absent", "absent.tags"):
        with pytest.raises(InputError, match="absent.* does not exist"):
            read_table(spark, location, schemas.TAGS)
    with pytest.raises(InputError, match="lacks the columns ipid, tagid, tagweight"):
        read_table(spark, output, schemas.TAGS)


@pytest.mark.parametrize(
    ("kind", "convert"), [("string", str), ("date", date.fromisoformat)]
)
def test_catalog_table_lookup_and_partition_pruning(spark, output, kind, convert):
    rows = [("a", "", 1, convert(MONDAY))] * 2
    rows += [("b", "t", 2, convert(TUESDAY)), ("c", "t", 3, None)]
    tags = make_df(spark, rows, f"ipid string, tagid string, tagweight int, dt {kind}")
    tags.createOrReplaceTempView("a_view")
    database = f"by_{kind}"
    for _ in range(2):
        catalog.store_tag_table(tags, f"{database}.tags", output)

    assert database in catalog.list_databases(spark)
    assert catalog.list_tables(spark, database) == ["tags"]
    assert spark.catalog.currentDatabase() == "default"
    monday_df = on_day(catalog.read_tag_table(spark, f"{database}.tags"), MONDAY)
    assert_rows_equal(monday_df, [("a", "", "1", MONDAY)] * 2)
    assert f"dt={MONDAY}]" in get_physical_plan(monday_df)
    with pytest.raises(InputError, match=r"has \['tags'\]"):
        catalog.read_tag_table(spark, f"{database}.other")


@pytest.mark.parametrize("day_column", ["dt", None])
def test_registered_output_reflects_later_writes(spark, output, day_column):
    output_table = OutputTable(spark, f"{output}/it's here", day_column, "json")
    output_table.replace(make_df(spark, [], COLUMNS))
    catalog.register_output(spark, f"{output}/it's here", "reports.counts")
    for rows in (
        [(f"2020-06-{day:02d}", day) for day in range(1, 13)],
        [(TUESDAY, 3)],
        [],
    ):
        OutputTable.open(spark, f"{output}/it's here").replace(
            make_df(spark, rows, COLUMNS)
        )
        assert_rows_equal(spark.sql("SELECT dt, n FROM reports.counts"), rows)
    assert (
        sum(file.read_text().count("\n") for file in Path(output).rglob("part-*")) == 13
    )


def test_browse_catalog_lists_tables_and_columns_but_not_views(spark, table):
    table.register("shelf_full.counts")
    spark.sql("CREATE DATABASE shelf_empty")
    spark.range(1).createOrReplaceTempView("a_view")
    expected = [("shelf_empty", None, None), ("shelf_full", "counts", ["n", "dt"])]
    assert_rows_equal(catalog.browse_catalog(spark, prefix="shelf_"), expected)
    assert_rows_equal(catalog.browse_catalog(spark, "Shelf_Full"), expected[1:])
    assert "default" in {
        row.database_name for row in catalog.browse_catalog(spark).collect()
    }
    with pytest.raises(InputError, match="the database absent does not exist"):
        catalog.browse_catalog(spark, "absent")


def test_managed_table_is_not_overwritten(spark, output):
    spark.range(3).write.saveAsTable("default.managed")
    with pytest.raises(ValueError, match="would lose its data"):
        catalog.store_tag_table(
            make_df(spark, [], schemas.TAGS), "default.managed", output
        )
    assert spark.table("default.managed").count() == 3


def test_scratch_path_uses_configured_checkpoint_dir(spark, output):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: output}):
            assert scratch.scratch_path(spark, "job").startswith(f"file:{output}/job-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("megabytes", "is_broadcast"), [(1, True), (40, False)])
def test_broadcasts_only_when_measured_size_is_small(spark, megabytes, is_broadcast):
    right_df = spark.range(megabytes).withColumn("text", repeat(lit("x"), 2**20))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            spark.range(9).join(scratch.broadcast_if_small(right_df), "id", "left")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
