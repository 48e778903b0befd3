"""Tag co-occurrence analyses: rule drift, affinity, negative association and missing tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
)

from tagloom.algorithms.pairing import spread
from tagloom.functions.addresses import ipv4_to_long, network_name, network_start
from tagloom.functions.counts import exact_product, fraction_sort_key
from tagloom.functions.days import checked_day, shift_day
from tagloom.operators.association import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    to_directed_rules,
    mine_rules,
    with_metrics,
)
from tagloom.operators.baskets import ADDRESS_DAY_KEY, PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets
from tagloom.operators.slices import between_days, daily_observations
from tagloom.operators.tag_classes import TagClasses
from tagloom.scratch import broadcast_if_small

_NO_NETWORK = -1
_SHARDS_PER_MAGNITUDE = 16


def rule_drift(
    tags: DataFrame,
    last_day: str,
    days: int = 7,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare strong rules in the ``days`` ending on ``last_day`` with the equally long prior period.

    Baskets are keyed by address and day. ``status`` is ``new``, ``gone`` or ``kept``. Support is
    reported for both periods, even if the rule is strong in only one.
    """
    is_new = col("day") > lit(shift_day(last_day, -days)).cast("date")
    observations = daily_observations(
        between_days(tags, shift_day(last_day, 1 - 2 * days), checked_day(last_day))
    )
    baskets = Baskets(
        observations, ADDRESS_DAY_KEY, population=when(is_new, "new").otherwise("old")
    )

    def filter_frequent_in_any_period(tag_counts: DataFrame) -> DataFrame:
        is_frequent = bool_or(thresholds.is_frequent("n_tag")).over(
            Window.partitionBy("tagid")
        )
        return tag_counts.withColumn("keep", is_frequent).filter("keep").drop("keep")

    metrics = with_metrics(
        count_baskets(baskets, relevant=filter_frequent_in_any_period).pairs
    )
    periods = {name: col("population") == name for name in ("old", "new")}
    is_strong = thresholds.is_strong()
    comparison = metrics.groupBy(*PAIR_COLUMNS).agg(
        *[
            bool_or(in_period & is_strong).alias(name)
            for name, in_period in periods.items()
        ],
        *[
            F.max(when(in_period, col("support")).otherwise(0.0)).alias(
                f"{name}_support"
            )
            for name, in_period in periods.items()
        ],
    )
    status = when(~col("old"), "new").when(~col("new"), "gone").otherwise("kept")
    return comparison.filter(col("old") | col("new")).select(
        *PAIR_COLUMNS, status.alias("status"), "old_support", "new_support"
    )


def network_rules(
    tags: DataFrame, thresholds: Thresholds, prefix_len: int = 16
) -> DataFrame:
    """Mine strong rules per ``network`` of valid addresses, with baskets keyed by address and day.

    Invalid addresses go into a sentinel population that is dropped at the end, so that an address
    is parsed once per basket rather than once per row.
    """
    network_key = coalesce(
        network_start(ipv4_to_long("ipid"), prefix_len), lit(_NO_NETWORK)
    )
    rules = mine_rules(
        Baskets(daily_observations(tags), ADDRESS_DAY_KEY, population=network_key),
        thresholds,
    )
    network = network_name(col("population"), lit(prefix_len)).alias("network")
    return (
        rules.filter(col("population") != _NO_NETWORK)
        .select(network, "*")
        .drop("population")
    )


def related_tags(baskets: Baskets, top_n: int = 10, min_count: int = 3) -> DataFrame:
    """Return each tag's top related tags by ``lift``, breaking ties by higher count, then name."""
    by_lift = fraction_sort_key(col("count_ab"), col("n_other")).desc()
    top_pairs = TagClasses.of(baskets, min_count).best_partners(
        top_n, by_lift, desc("count_ab")
    )
    scaled_count = col("count_ab").cast("double") * baskets.totals().scalar()
    lift = scaled_count / (col("n_tag").cast("double") * col("n_other"))
    related_tag = col("other").alias("related_tag")
    return top_pairs.select(
        "tagid", "place", related_tag, "count_ab", lift.alias("lift")
    )


def exclusive_pairs(
    baskets: Baskets, min_expected: int = 5, shortfall_factor: int = 5
) -> DataFrame:
    """Find negatively associated pairs, whose count is below ``expected / shortfall_factor``.

    ``expected`` assumes independence and must be at least ``min_expected``. Candidates come from
    the tag counts, so that pairs that never co-occur are included. Tags are joined on the log2
    bucket of their count, so each is paired only with tags in buckets that can reach that minimum.
    """
    n_tag = col("n_tag")
    n_baskets = col("n_baskets")

    def filter_eligible_tags(tag_counts: DataFrame) -> DataFrame:
        max_count = tag_counts.agg(F.max("n_tag")).scalar()
        return tag_counts.filter(
            exact_product(n_tag, max_count) >= min_expected * n_baskets
        )

    def log2_bucket(count: Column) -> Column:
        return floor(log2(count))

    counts = count_baskets(baskets, relevant=filter_eligible_tags)
    eligible_tags = filter_eligible_tags(counts.tags)
    less_frequent = eligible_tags.select(
        struct("n_tag", "tagid").alias("rarer"),
        log2_bucket(n_tag).alias("magnitude"),
        pmod(F.hash("tagid"), _SHARDS_PER_MAGNITUDE).alias("shard"),
    )
    candidate_buckets = sequence(
        log2_bucket(min_expected * n_baskets / n_tag), log2_bucket(n_tag)
    )
    more_frequent = (
        eligible_tags.filter(exact_product(n_tag, n_tag) >= min_expected * n_baskets)
        .withColumn("magnitude", explode(candidate_buckets))
        .withColumn("shard", explode(lit(list(range(_SHARDS_PER_MAGNITUDE)))))
        .select(
            struct("n_tag", "tagid").alias("commoner"), "magnitude", "shard", n_baskets
        )
    )
    count_product = exact_product(col("rarer.n_tag"), col("commoner.n_tag"))
    candidates = (
        spread(less_frequent, "magnitude", "shard")
        .join(more_frequent, ["magnitude", "shard"])
        .filter(
            (col("rarer") < col("commoner"))
            & (count_product >= min_expected * n_baskets)
        )
        .withColumn("tag_a", greatest("rarer.tagid", "commoner.tagid"))
        .withColumn("tag_b", least("rarer.tagid", "commoner.tagid"))
    )
    return (
        candidates.join(
            counts.pairs.select(*PAIR_COLUMNS, "count_ab"), list(PAIR_COLUMNS), "left"
        )
        .fillna(0, ["count_ab"])
        .filter(
            exact_product(col("count_ab") * shortfall_factor, n_baskets) < count_product
        )
        .select(
            *PAIR_COLUMNS,
            "count_ab",
            (count_product.cast("double") / n_baskets).alias("expected"),
        )
    )


def suggest_missing_tags(
    baskets: Baskets, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Suggest tags that are missing from a basket but implied by a strong rule on one of its tags.

    ``because_tag`` is the basket's tag that implies ``suggested_tag`` with the highest confidence.
    """
    rules = broadcast_if_small(
        to_directed_rules(mine_rules(baskets, thresholds), *baskets.scope)
    )
    suggestion_key = [*baskets.basket_columns, "other"]
    best_rule = F.min(
        struct((-col("confidence")).alias("doubt"), "tagid", "confidence")
    )
    memberships = baskets.memberships()
    return (
        memberships.join(rules, baskets.tag_columns)
        .join(
            memberships.withColumnRenamed("tagid", "other"), suggestion_key, "left_anti"
        )
        .groupBy(*suggestion_key)
        .agg(best_rule.alias("best"))
        .select(
            *baskets.basket_columns,
            col("other").alias("suggested_tag"),
            col("best.tagid").alias("because_tag"),
            "best.confidence",
        )
    )


def find_supporting_baskets(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return the baskets containing each pair, with ``n`` as the product of the tags' row counts."""
    multiplicities = baskets.multiplicities()

    def rename_for_tag(tag_col: str) -> DataFrame:
        return multiplicities.withColumnsRenamed(
            {"tagid": tag_col, "n": f"n_{tag_col}"}
        )

    return (
        rename_for_tag("tag_a")
        .join(
            broadcast_if_small(pairs.select(*baskets.scope, *PAIR_COLUMNS)),
            [*baskets.scope, "tag_a"],
        )
        .join(rename_for_tag("tag_b"), [*baskets.basket_columns, "tag_b"])
        .select(
            *baskets.basket_columns,
            *PAIR_COLUMNS,
            (col("n_tag_a") * col("n_tag_b")).alias("n"),
        )
    )
