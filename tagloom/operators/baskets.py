"""Baskets: the groups within which tag co-occurrence is counted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tagloom.scratch import broadcast_if_small

PAIR_COLUMNS = ("tag_a", "tag_b")
ADDRESS_DAY_KEY = ("ipid", "day")


@dataclass(frozen=True, eq=False)
class Baskets:
    """Rows that each assign a ``tagid`` to a basket. Duplicates are allowed; nulls are not.

    ``key`` identifies a basket, such as an address or an address and a day. ``population`` is an
    expression over the key, such as its day or network, whose values are counted separately. It is
    evaluated after rows have been aggregated, and appears in results as the ``population`` column.
    """

    rows: DataFrame
    key: tuple[str, ...] = ("ipid",)
    population: Column | None = None

    @property
    def scope(self) -> list[str]:
        """The population grouping column, if any."""
        return [] if self.population is None else ["population"]

    @property
    def basket_columns(self) -> list[str]:
        """The columns that identify a basket and its population."""
        return [*self.scope, *self.key]

    @property
    def tag_columns(self) -> list[str]:
        """The columns that identify a tag within its population."""
        return [*self.scope, "tagid"]

    def with_population(self, df: DataFrame) -> DataFrame:
        """Derive ``population`` from the key columns, if configured and not already present."""
        if self.population is None or "population" in df.columns:
            return df
        return df.withColumn("population", self.population)

    def with_rows(self, rows: DataFrame) -> Baskets:
        """Return new baskets over ``rows`` with the same key and population."""
        return Baskets(rows, self.key, self.population)

    def memberships(self) -> DataFrame:
        """Deduplicate to one row per basket and tag."""
        return self.with_population(self.rows.select(*self.key, "tagid").distinct())

    def multiplicities(self) -> DataFrame:
        """Return the row count ``n`` for each basket and tag."""
        counts = self.rows.groupBy(*self.key, "tagid").agg(count("*").alias("n"))
        return self.with_population(counts)

    def totals(self) -> DataFrame:
        """Return ``n_baskets`` per population, including baskets with a single tag."""
        baskets = self.with_population(self.rows.select(*self.key).distinct())
        return baskets.groupBy(*self.scope).agg(count("*").alias("n_baskets"))

    def per_tag(self, *aggregates: Column) -> DataFrame:
        """Aggregate rows by tag and add the population's ``n_baskets``."""
        tags = (
            self.with_population(self.rows).groupBy(*self.tag_columns).agg(*aggregates)
        )
        if self.scope:
            return tags.join(broadcast_if_small(self.totals()), self.scope)
        return tags.withColumn("n_baskets", self.totals().scalar())
