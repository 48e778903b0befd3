"""Cluster tags by strong association rules, and addresses by rare tags or identical profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
)

from tagloom.algorithms.bitsets import Vocabulary
from tagloom.algorithms.components import connected_components
from tagloom.algorithms.pairing import self_join_pairs
from tagloom.functions.tokens import set_fingerprint
from tagloom.operators.baskets import ADDRESS_DAY_KEY, PAIR_COLUMNS
from tagloom.operators.slices import daily_observations
from tagloom.scratch import broadcast_if_small, materialize


def rule_clusters(rules: DataFrame) -> DataFrame:
    """Return each tag in ``rules`` with its cluster's smallest tag and size, and its degree."""
    edges = materialize(rules.select(*PAIR_COLUMNS))
    degrees = (
        edges.select(explode(array(*PAIR_COLUMNS)).alias("tagid"))
        .groupBy("tagid")
        .agg(count("*").alias("n_links"))
    )
    clusters = connected_components(edges, *PAIR_COLUMNS).toDF(
        "tagid", "cluster_tag", "cluster_size"
    )
    return clusters.join(degrees, "tagid")


def address_groups(
    pairs: DataFrame, max_ips_per_tag: int = 50, min_shared_tags: int = 3
) -> DataFrame:
    """Return each address with the smallest address and size of its connected component.

    Two addresses are linked if they share at least ``min_shared_tags`` rare tags. A tag is rare if
    at most ``max_ips_per_tag`` addresses have it, which also bounds the pairs generated per tag.
    """
    distinct_pairs = materialize(pairs.distinct())
    rare_tags = broadcast_if_small(
        distinct_pairs.groupBy("tagid")
        .count()
        .filter(col("count").between(2, max_ips_per_tag))
        .select("tagid")
    )
    rare_tag_rows = distinct_pairs.join(rare_tags, "tagid", "left_semi")
    edges = (
        self_join_pairs(
            rare_tag_rows, ["tagid"], col("ipid"), max_width=max_ips_per_tag
        )
        .groupBy("a", "b")
        .count()
        .filter(col("count") >= min_shared_tags)
    )
    components = connected_components(edges, "a", "b").withColumnRenamed("node", "ipid")
    return (
        distinct_pairs.select("ipid")
        .distinct()
        .join(components, "ipid", "left")
        .select(
            "ipid",
            coalesce("component", "ipid").alias("group_ip"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def identical_profile_groups(tags: DataFrame) -> DataFrame:
    """Find daily tag sets that are identical for two or more addresses, a sign of shared tooling.

    Only shared sets are collected into arrays, which avoids building one for a lone scanner.
    """
    observations = daily_observations(tags)
    vocabulary = Vocabulary.of(observations)
    sorted_tags = sort_array(collect_list("tagid")).alias("tags")
    if vocabulary is not None:
        groups = _group_profiles_by_content(
            vocabulary.pack(observations, ADDRESS_DAY_KEY), "bits"
        )
        decoded_groups = (
            vocabulary.unpack(groups).groupBy(*groups.columns).agg(sorted_tags)
        )
        return decoded_groups.select("tags", *groups.drop("bits").columns)

    distinct_rows = materialize(observations.distinct())
    fingerprints = materialize(
        distinct_rows.groupBy(*ADDRESS_DAY_KEY).agg(
            set_fingerprint("tagid").alias("print")
        )
    )
    candidates = fingerprints.join(
        broadcast_if_small(_group_profiles_by_content(fingerprints, "print")),
        "print",
        "left_semi",
    )
    profiles = distinct_rows.join(
        broadcast_if_small(candidates), list(ADDRESS_DAY_KEY), "left_semi"
    ).groupBy(*ADDRESS_DAY_KEY)
    return _group_profiles_by_content(profiles.agg(sorted_tags), "tags")


def _group_profiles_by_content(profiles: DataFrame, content_col: str) -> DataFrame:
    return (
        profiles.groupBy(content_col)
        .agg(
            count_distinct("ipid").alias("n_ips"),
            count("*").alias("n_profiles"),
            F.min("day").cast("string").alias("first_day"),
            F.max("day").cast("string").alias("last_day"),
        )
        .filter(col("n_ips") >= 2)
    )
