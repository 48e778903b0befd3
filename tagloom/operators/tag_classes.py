"""Count co-occurrences between equivalence classes of tags that occur in exactly the same baskets.

A few scanners that share many thousands of tags would produce a quadratic number of pairs. Their
tags collapse into a few classes, and every tag pair has the same counts as its class pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from tagloom.algorithms.identical_sets import group_identical_sets
from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets
from tagloom.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class TagClasses:
    """Tag equivalence classes and their co-occurrence counts.

    ``members`` maps each ``tagid`` to its basket count ``n_tag`` and class representative ``leader``.
    ``pairs`` holds ``count_ab`` for each pair of co-occurring leaders ``tag_a`` > ``tag_b``.
    """

    members: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, baskets: Baskets, min_count: int = 1) -> TagClasses:
        """Build the classes and class pairs that occur in at least ``min_count`` baskets."""
        memberships = materialize(baskets.memberships())
        tag_baskets = memberships.select("tagid", struct(*baskets.key).alias("basket"))
        members = group_identical_sets(tag_baskets, "tagid", "basket", min_count)
        leaders = broadcast_if_small(
            members.filter(col("tagid") == col("leader")).select("tagid")
        )
        pairs = count_baskets(
            Baskets(memberships.join(leaders, "tagid"), baskets.key), min_count
        ).pairs
        return cls(
            members.withColumnRenamed("size", "n_tag"),
            pairs.select(*PAIR_COLUMNS, "count_ab"),
        )

    def best_partners(self, top_n: int, *order_by: Column) -> DataFrame:
        """Return the top ``top_n`` co-occurring tags (``other``) per ``tagid``, ranked in ``place``.

        Tags are ranked by ``order_by``, then by name. The ordering may use ``count_ab`` and
        ``n_other``, which are returned along with ``n_tag``. Only a class's first ``top_n + 1`` tags
        by name can rank high enough, so the rest are pruned before the join.
        """

        def top_n_per_group(
            df: DataFrame, group_col: str, n: int, *sort_cols: Column | str
        ) -> DataFrame:
            rank = row_number().over(Window.partitionBy(group_col).orderBy(*sort_cols))
            return df.withColumn("place", rank).filter(col("place") <= n)

        # Keep one extra row in both rankings, because self-pairs are removed afterwards.
        candidate_tags = top_n_per_group(
            self.members, "leader", top_n + 1, "tagid"
        ).selectExpr("leader AS other_class", "tagid AS other", "n_tag AS n_other")
        cooccurrences = (
            self.pairs.toDF("leader", "other_class", "count_ab")
            .union(self.pairs.select("tag_b", "tag_a", "count_ab"))
            .union(
                self.members.filter("tagid = leader").select("leader", "tagid", "n_tag")
            )
            .join(broadcast_if_small(candidate_tags), "other_class")
        )
        top_per_class = top_n_per_group(
            cooccurrences, "leader", top_n + 1, *order_by, "other"
        )
        tag_pairs = self.members.join(
            broadcast_if_small(top_per_class), "leader"
        ).filter("tagid != other")
        return top_n_per_group(tag_pairs, "tagid", top_n, "place").drop(
            "leader", "other_class"
        )
