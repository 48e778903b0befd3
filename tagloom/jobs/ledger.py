"""Incremental aggregation over batches with duplicate and late-arriving rows.

Late rows must never be dropped, so the underlying facts cannot expire. They are stored in date
partitions instead of executor streaming state, so inactive days add no processing cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.scratch import broadcast_if_small
from tagloom.sinks.output_table import OutputTable

Transform = Callable[[DataFrame], DataFrame]


class IncrementalAggregate:
    """Maintain a ``facts`` table and a ``results`` table derived from it per key.

    ``combine`` deduplicates or pre-aggregates facts from one or more batches. ``derive`` computes
    each key's results from its combined facts. ``key`` must include ``day_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        day_column: str,
        key: Sequence[str],
        combine: Transform,
        derive: Transform,
    ):
        self.facts = OutputTable(spark, f"{path}/facts", day_column)
        self.results = OutputTable(spark, f"{path}/results", day_column)
        self._key = list(key)
        self._combine = combine
        self._derive = derive

    def merge(self, facts: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of facts and upsert the results for the affected keys.

        Only the batch's date partitions are read, and only the affected keys are re-aggregated. If
        interrupted between the two writes, retrying the call completes the merge.
        """
        appended = self.facts.append(self._combine(facts), batch_id=batch_id)
        combined_facts = appended.rows
        affected_keys = None
        if appended.earlier is not None:
            affected_keys = broadcast_if_small(
                appended.rows.select(*self._key).distinct()
            )
            existing_facts = appended.earlier.join(
                affected_keys, self._key, "left_semi"
            )
            combined_facts = self._combine(appended.rows.unionByName(existing_facts))
        self.results.upsert(
            self._derive(combined_facts), affected_keys, appended.partitions
        )
