"""Track day-to-day changes in each address's tags.

Rows are reduced to at most one per key and day before any window function runs, so window size is
bounded by the number of days, regardless of how many rows an address has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    format_string,
    lag,
    lead,
    lit,
    sequence,
    substr,
    when,
    zip_with,
)

from tagloom.algorithms.bitsets import Vocabulary
from tagloom.algorithms.periods import find_consecutive_periods
from tagloom.algorithms.products import count_cooccurrences
from tagloom.functions.tokens import is_tag_code, tag_family, tag_level
from tagloom.operators.baskets import ADDRESS_DAY_KEY, Baskets
from tagloom.operators.cooccurrence import count_baskets
from tagloom.operators.slices import daily_observations
from tagloom.scratch import materialize


def tag_intervals(tags: DataFrame) -> DataFrame:
    """Return consecutive-day periods per address and tag; current ones end on the table's last day."""
    observations = daily_observations(tags)
    return _periods(observations).select(
        "ipid",
        "tagid",
        col("first").cast("string").alias("first_day"),
        col("last").cast("string").alias("last_day"),
        (datediff("last", "first") + 1).cast("long").alias("n_days"),
        (col("last") == observations.agg(F.max("day")).scalar()).alias("is_current"),
    )


def tag_churn(tags: DataFrame) -> DataFrame:
    """Count the addresses that gained, kept and lost each tag between consecutive days with data.

    A tag is gained on a period's first day, kept on its remaining days, and lost the day after it ends.
    """
    day = col("day")
    first = col("first")
    last = col("last")
    conditions = {
        "n_gained": day == first,
        "n_kept": (day > first) & (day <= last),
        "n_lost": day > last,
    }
    changes = materialize(
        _periods(daily_observations(tags))
        .groupBy("tagid", first, last)
        .count()
        .withColumn("day", explode(sequence(first, date_add(last, 1))))
        .groupBy(day, "tagid")
        .agg(
            *[
                F.sum(cond.cast("int") * col("count")).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )
    observed_days = (
        changes.filter(col("n_gained") + col("n_kept") > 0).select(day).distinct()
    )
    comparable_days = observed_days.intersect(observed_days.select(date_add(day, 1)))
    return changes.join(comparable_days, "day", "left_semi").select(
        day.cast("string").alias("dt"), "tagid", *conditions
    )


def level_transitions(tags: DataFrame) -> DataFrame:
    """Count day-to-day level transitions per family, for addresses with a single level on each day."""
    level = tag_level("tagid").try_cast("int")
    unambiguous_levels = (
        daily_observations(tags)
        .filter(is_tag_code("tagid"))
        .groupBy("ipid", tag_family("tagid").alias("family"), "day")
        .agg(F.min(level).alias("level"), F.max(level).alias("highest"))
        .filter(col("level") == col("highest"))
    )
    day_window = Window.partitionBy("ipid", "family").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(day_window)) == 1
    transitions = (
        unambiguous_levels.withColumn(
            "origin", when(is_consecutive, lag("level").over(day_window))
        )
        .filter(col("origin").isNotNull())
        .groupBy("family", "origin", "level")
        .agg(count("*").alias("n_moves"))
    )
    origin_total = F.sum("n_moves").over(Window.partitionBy("family", "origin"))
    return transitions.select(
        "family",
        format_string("%03d", "origin").alias("from_level"),
        format_string("%03d", "level").alias("to_level"),
        "n_moves",
        (col("n_moves") / origin_total).alias("share"),
    )


def next_day_rules(tags: DataFrame, min_count: int = 5) -> DataFrame:
    """Measure how often an address with ``tag_before`` gains ``tag_after`` the next day.

    Counts are over steps, where a step is two consecutive days on which an address has tags.
    """
    observations = daily_observations(tags)
    vocabulary = Vocabulary.of(observations)
    if vocabulary is None:
        counts = _count_marked_steps(observations, min_count)
    else:
        counts = _count_packed_steps(observations, vocabulary, min_count)
    return counts.select(
        col("tag_a").alias("tag_before"),
        col("tag_b").alias("tag_after"),
        "count_ab",
        (col("count_ab") / col("n_baskets")).alias("support"),
        (col("count_ab") / col("count_a")).alias("confidence"),
    )


def _periods(observations: DataFrame) -> DataFrame:
    return find_consecutive_periods(observations, ["ipid", "tagid"])


def _next_day_value(column: str) -> Column:
    """Return the column's value on the address's next calendar day, or null if that day has no row."""
    day_window = Window.partitionBy("ipid").orderBy("day")
    is_consecutive = datediff(lead("day").over(day_window), "day") == 1
    return when(is_consecutive, lead(column).over(day_window))


def _count_packed_steps(
    observations: DataFrame, vocabulary: Vocabulary, min_count: int
) -> DataFrame:
    gained_bits = zip_with(
        "next", "bits", lambda new, old: new.bitwiseAND(bitwise_not(old))
    )
    steps = (
        vocabulary.pack(observations, ADDRESS_DAY_KEY)
        .withColumn("next", _next_day_value("bits"))
        .filter(col("next").isNotNull())
        .withColumn("other_bits", gained_bits)
    )
    return vocabulary.name_pairs(count_cooccurrences(steps, min_count=min_count))


def _count_marked_steps(observations: DataFrame, min_count: int) -> DataFrame:
    """Count pairs with one basket per step, prefixing first-day tags with ``>`` and new tags with ``<``."""
    steps = (
        observations.select(*ADDRESS_DAY_KEY)
        .distinct()
        .withColumn("next", _next_day_value("day"))
        .filter(col("next").isNotNull())
    )
    periods = materialize(_periods(observations))

    def prefix_tags(prefix: str, day: Column) -> DataFrame:
        tagid = concat(lit(prefix), "tagid")
        return periods.select("ipid", tagid.alias("tagid"), day.alias("day"))

    antecedents = prefix_tags(">", explode(sequence("first", "last")))
    rows = antecedents.unionByName(prefix_tags("<", date_sub("first", 1)))
    step_rows = materialize(rows.join(steps, list(ADDRESS_DAY_KEY), "left_semi"))
    return (
        count_baskets(Baskets(step_rows, ADDRESS_DAY_KEY), min_count)
        .pairs.filter(col("tag_a").startswith(">") & col("tag_b").startswith("<"))
        .withColumns({tag: substr(tag, lit(2)) for tag in ("tag_a", "tag_b")})
    )
