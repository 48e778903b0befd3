"""Queries for tag co-occurrence and for linking addresses by shared tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.association import backfill_rules, mine_day
from tagloom.operators import association, itemsets, linkage, similarity, tag_relations
from tagloom.operators.association import DEFAULT_THRESHOLDS, Thresholds
from tagloom.operators.baskets import ADDRESS_DAY_KEY, PAIR_COLUMNS, Baskets
from tagloom.operators.history import next_day_rules
from tagloom.operators.slices import entity_tag_pairs, pairs_for_day, daily_observations
from tagloom.plans import REPORT_DAY, WEEK_START
from tagloom.scratch import scratch_path
from tagloom.sources.tables import InputTables

# In a small population 1% support can be a single basket, so also require at least five baskets.
WELL_ATTESTED = Thresholds(min_count=5)
ANY_SUPPORT = Thresholds(min_support=0, min_count=5)


def tag_association_rules(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: str | None = None,
) -> DataFrame:
    """Mine one day's strong bidirectional association rules between tags."""
    output = output or scratch_path(spark, "rules")
    return mine_day(InputTables(spark, data_dir).tags(), output, day, thresholds)


def tag_association_rules_rows(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: str | None = None,
) -> DataFrame:
    """Mine one day's rules for legacy consumers. Duplicate rows count, so ratios can exceed 1."""
    output = output or scratch_path(spark, "rules")
    return mine_day(
        InputTables(spark, data_dir).tags(), output, day, thresholds, counting="rows"
    )


def daily_association_rules(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally backfill a date-partitioned table of strong rules and return it."""
    output = output or scratch_path(spark, "daily-rules")
    return backfill_rules(InputTables(spark, data_dir).tags(), output, thresholds)


def tag_frequency(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Count a day's rows and addresses per tag, along with the day's total address count."""
    return association.tag_frequency(_load_day_pairs(spark, data_dir, day))


def candidate_tag_pairs(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """List all pairs of a day's tags with their frequencies, including pairs that never co-occur."""
    return association.candidate_pairs(_load_day_pairs(spark, data_dir, day))


def rule_metrics(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Compute support and confidence for all of a day's co-occurring pairs, for tuning thresholds."""
    return association.rule_metrics(Baskets(_load_day_pairs(spark, data_dir, day)))


def rule_drift(
    spark: SparkSession, data_dir: str, last_day: str = REPORT_DAY
) -> DataFrame:
    """Compare strong rules week over week, marking each as ``new``, ``kept`` or ``gone``."""
    return tag_relations.rule_drift(InputTables(spark, data_dir).tags(), last_day)


def network_association_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = WELL_ATTESTED
) -> DataFrame:
    """Mine rules per /16 network to find local patterns that global mining misses."""
    rules = tag_relations.network_rules(InputTables(spark, data_dir).tags(), thresholds)
    return rules.drop("count_a", "count_b")


def wide_vocabulary_rules(
    spark: SparkSession,
    data_dir: str,
    entity_column: str = "ipid",
    tag_column: str = "tagid",
    thresholds: Thresholds = ANY_SUPPORT,
    table: str = "entity_tags",
) -> DataFrame:
    """Mine strong rules over sparse, high-cardinality tags in any entity table, including scanners."""
    df = InputTables(spark, data_dir).read(
        table, {entity_column: "string", tag_column: "string"}
    )
    baskets = Baskets(entity_tag_pairs(df, entity_column, tag_column))
    return association.mine_rules(baskets, thresholds).drop("count_a", "count_b")


def related_tags_top(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List each tag's top related tags by lift, as leads for an investigation."""
    return tag_relations.related_tags(
        Baskets(_load_entity_tag_pairs(spark, data_dir)), places
    )


def exclusive_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags that co-occur per address and day far less often than expected by chance."""
    baskets = Baskets(
        daily_observations(InputTables(spark, data_dir).tags()), ADDRESS_DAY_KEY
    )
    return tag_relations.exclusive_pairs(baskets)


def next_day_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules in which a tag predicts a new tag on the following day."""
    return next_day_rules(InputTables(spark, data_dir).tags())


def missing_tag_suggestions(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Suggest tags that are likely missing from an address, based on the day's strong rules."""
    return tag_relations.suggest_missing_tags(
        Baskets(_load_day_pairs(spark, data_dir, day)), thresholds
    )


def approx_pair_support(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Return the support of frequent pairs over the full history, without sampling baskets."""
    baskets = Baskets(
        daily_observations(InputTables(spark, data_dir).tags()), ADDRESS_DAY_KEY
    )
    frequent_pairs = association.mine_rules(
        baskets, Thresholds(min_support, min_confidence=0)
    )
    return frequent_pairs.select(
        *PAIR_COLUMNS, frequent_pairs["support"].alias("est_support")
    )


def frequent_tag_sets(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = WELL_ATTESTED,
) -> DataFrame:
    """Mine frequent itemsets of any size from one day's address tags."""
    return itemsets.mine_frequent_itemsets(
        _load_day_pairs(spark, data_dir, day), thresholds
    )


def multi_tag_rules(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = WELL_ATTESTED,
) -> DataFrame:
    """Mine rules whose multi-tag antecedent gives higher confidence than any proper subset of it."""
    frequent_itemsets = frequent_tag_sets(spark, data_dir, day, thresholds)
    return itemsets.mine_productive_rules(frequent_itemsets, thresholds.min_confidence)


def rule_tag_clusters(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find connected components of tags linked by strong rules, which suggest redundant tags."""
    baskets = Baskets(_load_day_pairs(spark, data_dir, day))
    return linkage.rule_clusters(association.mine_rules(baskets, thresholds))


def linked_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of addresses linked by rare tags, which suggest a common operator."""
    return linkage.address_groups(_load_entity_tag_pairs(spark, data_dir))


def similar_address_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find all address pairs whose tag sets have a Jaccard similarity of at least ``min_similarity``."""
    return similarity.find_similar_pairs(
        _load_entity_tag_pairs(spark, data_dir), min_similarity
    )


def _load_day_pairs(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return pairs_for_day(InputTables(spark, data_dir).tags(), day)


def _load_entity_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_tag_pairs(InputTables(spark, data_dir).entity_tags())
