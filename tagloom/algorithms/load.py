"""Partition rows by key, isolating skewed keys so that task size does not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tagloom.scratch import broadcast_if_small

ROWS_PER_TASK = 1_000_000
HEAVY_KEY_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 20


def split_skewed_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows, partitioned by ``keys``, and the hot-key rows (None if absent).

    Aggregations and windows within ``keys`` need no further shuffle of the non-skewed rows. Hot-key
    rows are not repartitioned, so they can be pre-aggregated. Sampling only decides which side a
    key goes to; a key is never split across both. ``df`` is scanned several times.
    """
    n_rows, hot_df = df.count(), None
    if n_rows > HEAVY_KEY_ROWS:
        key_hash = xxhash64(*keys)
        sample = df.sample(min(_SAMPLES_PER_HOT_KEY / HEAVY_KEY_ROWS, 1.0), seed=0)
        counts = sample.groupBy(key_hash.alias("heavy_code")).count()
        hot_hashes = broadcast_if_small(
            counts.filter(col("count") >= _SAMPLES_PER_HOT_KEY).drop("count")
        )
        if not hot_hashes.isEmpty():
            is_hot = key_hash == col("heavy_code")
            df, hot_df = [
                df.join(hot_hashes, is_hot, how) for how in ("left_anti", "left_semi")
            ]
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // HEAVY_KEY_ROWS
    )
    return (
        df.repartition(
            max(math.ceil(n_rows / ROWS_PER_TASK), min_partitions, 1), *keys
        ),
        hot_df,
    )
