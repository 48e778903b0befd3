"""Jobs that mine and write association rules, for a single day or as a backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagloom.functions.days import checked_day
from tagloom.jobs.backfill import ROWS_PER_STEP, backfill
from tagloom.operators.association import (
    RULE_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    mine_rules,
)
from tagloom.operators.baskets import Baskets
from tagloom.operators.slices import pairs_for_day, filter_tagged_rows
from tagloom.sinks.output_table import OutputTable


def mine_day(
    tags: DataFrame,
    output: str,
    run_date: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    counting: str = "entities",
) -> DataFrame:
    """Mine tag association rules from one day's addresses and write them as JSON Lines."""
    day = checked_day(run_date)
    mined_rules = mine_rules(
        Baskets(pairs_for_day(tags, day)), thresholds, counting, read_once=True
    )
    rules = mined_rules.select(*RULE_COLUMNS, lit(day).alias("run_date"))
    table = OutputTable(tags.sparkSession, output, "run_date", "json")
    return table.replace(rules, [day], notes={day: repr((thresholds, counting))}).drop(
        "run_date"
    )


def backfill_rules(
    tags: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    redo: Sequence[str] = (),
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Backfill the rule table's missing date partitions and recompute those in ``redo``."""

    def compute_rules(batch: DataFrame) -> DataFrame:
        baskets = Baskets(
            filter_tagged_rows(batch), ("ipid", "dt"), population=col("dt")
        )
        rules = mine_rules(baskets, thresholds, read_once=True)
        return rules.select(col("population").alias("dt"), *RULE_COLUMNS)

    table = OutputTable(tags.sparkSession, output, "dt")
    return backfill(table, tags, compute_rules, redo, rows_per_step)
