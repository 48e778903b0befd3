"""Group keys that have identical sets, without collecting any set into a single value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.functions.tokens import set_fingerprint
from tagloom.scratch import broadcast_if_small, materialize


def group_identical_sets(
    df: DataFrame, key: str, member: str, min_size: int = 1
) -> DataFrame:
    """Return each ``key`` with its set ``size`` and ``leader``, the smallest key with the same set.

    ``df`` must be deduplicated and is scanned several times. Fingerprints only identify a candidate
    leader. A join on the members verifies it, and mismatched keys are regrouped among themselves.
    """
    pending = df.groupBy(key).agg(set_fingerprint(member).alias("print"))
    pending = pending.filter(col("print.size") >= min_size)
    verified = []
    while True:
        pending = materialize(pending)
        leaders = broadcast_if_small(
            pending.groupBy("print").agg(F.min(key).alias("leader"))
        )
        candidates = pending.join(leaders, "print")
        non_leaders = candidates.filter(col(key) != col("leader")).select(key, "leader")
        mismatched = materialize(
            df.join(broadcast_if_small(non_leaders), key)
            .join(df.withColumnRenamed(key, "leader"), ["leader", member], "left_anti")
            .select(key)
            .distinct()
        )
        verified.append(candidates.join(mismatched, key, "left_anti"))
        if mismatched.isEmpty():
            result = reduce(DataFrame.unionByName, verified)
            return materialize(result.select(key, "print.size", "leader"))
        pending = pending.join(mismatched, key, "left_semi")
