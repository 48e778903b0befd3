"""Tests that compaction counts all duplicates and keeps partition sizes bounded."""

from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from tagloom.operators.quality import deduplicate_tag_rows
from tagloom.sources import schemas
from tests.support import assert_rows_equal, make_df, session_settings

NOON = datetime(2020, 6, 7, 12)


def test_partition_size_is_bounded_regardless_of_shuffle_partitions(spark):
    columns = [f"string(id) AS {name}" for name in schemas.TAGS]
    feed = spark.range(2_100_000).selectExpr(*columns, "localtimestamp() AS loaded_at")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_ids = deduplicate_tag_rows(feed).select(
            spark_partition_id().alias("task")
        )
        sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert sum(sizes) == 2_100_000
    assert max(sizes) < 1_000_000


def test_counts_duplicates_for_skewed_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr("tagloom.algorithms.load.HEAVY_KEY_ROWS", 100)
    counts = {
        (None, "t", None, None): 2000,
        ("", "t", None, None): 2,
        ("t", None, None, None): 1,
    }
    counts |= {(f"a{n}", "t", "1", "d"): n for n in range(1, 200, 7)}
    rows = [
        (*key, NOON + timedelta(minutes=delay))
        for key in counts
        for delay in range(counts[key])
    ]
    compacted = deduplicate_tag_rows(make_df(spark, rows, schemas.TAG_FEED))
    assert_rows_equal(compacted, [(*key, n, NOON) for key, n in counts.items()])
