"""Convert rows of ``ipid`` and ``feature`` into binary feature vectors for Spark ML estimators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, sort_array

from tagloom.scratch import materialize

MAX_FEATURES = 2**18
_VECTORS_PER_PARTITION = 50_000


def collect_feature_names(df: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted, distinct, non-null values as feature names.

    Raises ``ValueError`` above ``MAX_FEATURES``, since the model has to fit in memory.
    """
    values = df.select(column).dropna().distinct().limit(MAX_FEATURES + 1).collect()
    if len(values) > MAX_FEATURES:
        raise ValueError(
            f"{column} has more than {MAX_FEATURES} values, too many for one model"
        )
    return sorted(row[0] for row in values)


def aggregate_feature_sets(df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Build each ``ipid``'s sorted set of non-null ``features``, bounded by the vocabulary size."""
    features = sort_array(collect_set("feature")).alias("features")
    return df.groupBy("ipid", *extra_group_cols).agg(features)


def build_weighted_vectors(
    examples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Deduplicate examples, adding a feature ``vector`` and the occurrence count as ``weight``.

    Output partitioning and order depend only on the data, not on the input's partitioning or order,
    so a seeded estimator gives the same model for the same data.
    """
    weighted_df = materialize(
        examples.groupBy(*examples.columns).agg(count("*").alias("weight"))
    )
    n_partitions = weighted_df.count() // _VECTORS_PER_PARTITION + 1
    sorted_df = weighted_df.repartition(n_partitions, "features").sortWithinPartitions(
        *examples.columns
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(feature_names), "features", "vector", binary=True
    )
    return vectorizer.transform(sorted_df)
