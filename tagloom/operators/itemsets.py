"""Mine frequent tag itemsets of any size and association rules with multi-tag antecedents."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_get,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tagloom.functions.counts import exact_product
from tagloom.operators.association import Thresholds
from tagloom.operators.baskets import Baskets
from tagloom.scratch import broadcast_if_small, materialize

_BASKETS_PER_TASK = 200_000


def mine_frequent_itemsets(pairs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Mine frequent itemsets as sorted ``tags`` arrays using Spark's parallel FP-growth.

    Infrequent tags are dropped before baskets are aggregated, so even a scanner's basket is bounded
    by the number of frequent tags.
    """
    baskets = Baskets(materialize(pairs.distinct()))
    n_baskets = baskets.totals().first().n_baskets
    tag_counts = baskets.rows.groupBy("tagid").count()
    frequent_tags = broadcast_if_small(
        tag_counts.filter(thresholds.is_frequent("count", lit(n_baskets)))
    )
    n_cores = pairs.sparkSession.sparkContext.defaultParallelism
    transactions = materialize(
        baskets.rows.join(frequent_tags, "tagid", "left_semi")
        .repartition(max(n_cores, n_baskets // _BASKETS_PER_TASK), "ipid")
        .groupBy("ipid")
        .agg(collect_list("tagid").alias("items"))
        .select("items")
    )
    # FP-growth multiplies minSupport by the number of remaining baskets and rounds up.
    # The exact threshold is applied afterwards.
    min_count = max(
        thresholds.min_count, math.floor(thresholds.min_support * n_baskets)
    )
    min_support = min(1.0, (min_count - 0.5) / max(transactions.count(), 1))
    model = FPGrowth(minSupport=min_support).fit(transactions)
    return model.freqItemsets.filter(
        thresholds.is_frequent("freq", lit(n_baskets))
    ).select(
        sort_array("items").alias("tags"),
        size("items").alias("n_tags"),
        col("freq").alias("n_ips"),
        try_divide("freq", lit(n_baskets)).alias("support"),
    )


def mine_productive_rules(
    itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Mine productive association rules from two or more ``if_tags`` to a ``then_tag``.

    A rule is productive if its confidence exceeds that of every non-empty proper subset of its
    antecedent. ``itemsets`` is the output of ``mine_frequent_itemsets``. Most rules are pruned by
    an antecedent with one tag fewer, so only the rest are compared against all subsets.
    """
    itemsets = materialize(itemsets)
    antecedents = itemsets.select(
        col("tags").alias("if_tags"), col("n_ips").alias("n_if")
    )
    rules = materialize(
        itemsets.filter(col("n_tags") >= 2)
        .withColumn("then_tag", explode("tags"))
        .withColumn("if_tags", array_except("tags", array("then_tag")))
        .join(antecedents, "if_tags")
        .withColumn("confidence", col("n_ips") / col("n_if"))
        .filter(col("confidence") > min_confidence)
        .select("if_tags", "then_tag", "n_ips", "support", "confidence", "n_if")
    )
    immediate_subsets = transform(
        "if_tags", lambda tag: array_except("if_tags", array(tag))
    )
    proper_subsets = transform(
        sequence(lit(1), F.pow(2, size("if_tags")).cast("long") - 2),
        lambda mask: F.filter("if_tags", lambda _, index: bit_get(mask, index) == 1),
    )
    candidates = materialize(
        _prune_dominated_rules(
            rules.filter(size("if_tags") >= 2), immediate_subsets, rules
        )
    )
    return _prune_dominated_rules(candidates, proper_subsets, rules).drop("n_if")


def _prune_dominated_rules(
    candidates: DataFrame, antecedents: Column, rules: DataFrame
) -> DataFrame:
    """Drop candidates whose confidence is matched or exceeded by a more general rule.

    Each candidate is compared with the rules that have its consequent and one of ``antecedents``.
    """
    general_rules = rules.select(
        col("if_tags").alias("condition"),
        "then_tag",
        struct("n_ips", "n_if").alias("rival"),
    )
    is_dominated = exact_product(col("rival.n_ips"), col("n_if")) >= exact_product(
        col("n_ips"), col("rival.n_if")
    )
    dominated_rules = (
        candidates.withColumn("condition", explode(antecedents))
        .join(general_rules, ["condition", "then_tag"])
        .filter(is_dominated)
    )
    return candidates.join(dominated_rules, ["if_tags", "then_tag"], "left_anti")
