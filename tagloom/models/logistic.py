"""Logistic regression on analyst verdicts: a learned scorecard and a classifier over all tags."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    isnull,
    lit,
    substring_index,
    when,
)

from tagloom.functions.addresses import is_ipv4
from tagloom.models.features import (
    collect_feature_names,
    aggregate_feature_sets,
    build_weighted_vectors,
)
from tagloom.operators.slices import filter_tagged_rows
from tagloom.operators.verdicts import latest_labels
from tagloom.scratch import materialize

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and intercept of a linear model."""

    weights: dict[str, float]
    intercept: float | None


def learn_scorecard(
    tags: DataFrame,
    scorecard: DataFrame,
    verdicts: DataFrame,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Return each scorecard tag's ``points``, learned ``weight`` and training count ``n_ips``.

    Minimises the mean log loss plus ``l2_penalty`` times the squared weights, over the labelled
    addresses in ``tags``. Weights are null unless both classes are present.
    """
    scorecard_tags = scorecard.select("tagid", col("tagid").alias("feature"))
    feature_sets = aggregate_feature_sets(tags.join(scorecard_tags, "tagid", "left"))
    examples = materialize(
        feature_sets.join(latest_labels(verdicts), "ipid").drop("ipid")
    )
    feature_names = collect_feature_names(scorecard, "tagid")
    can_train = feature_names and all(_label_counts(examples))
    model = (
        _fit(examples, feature_names, l2_penalty)
        if can_train
        else LinearModel({}, None)
    )

    tag_counts = _count_by_feature(examples).withColumnRenamed("feature", "tagid")
    weights = _weight_table(tags.sparkSession, model.weights).withColumnRenamed(
        "feature", "tagid"
    )
    return (
        scorecard.join(tag_counts, "tagid", "left")
        .join(weights, "tagid", "left")
        .select(
            "tagid",
            "points",
            coalesce("count", lit(0)).alias("n_ips"),
            "weight",
            lit(model.intercept).cast("double").alias("intercept"),
        )
    )


def address_features(tags: DataFrame) -> DataFrame:
    """Collect each valid address's tags as ``features``, prefixed to avoid colliding with the intercept."""
    valid_rows = filter_tagged_rows(tags).filter(is_ipv4("ipid"))
    return materialize(
        aggregate_feature_sets(
            valid_rows.withColumn("feature", concat(lit("tag:"), "tagid"))
        )
    )


def with_data_split(addresses: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``malicious`` and ``data_split``, holding out addresses whose last octet is divisible by 5."""
    is_held_out = substring_index("ipid", ".", -1).try_cast("int") % 5 == 0
    split = (
        when(isnull("malicious"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return addresses.join(latest_labels(verdicts), "ipid", "left").withColumn(
        "data_split", split
    )


def train_classifier(addresses: DataFrame, prior_strength: float = 25.0) -> DataFrame:
    """Fit on the ``train`` split and return ``feature`` and ``weight`` rows, including the intercept.

    ``prior_strength`` is the L2 penalty relative to the summed loss, so regularisation weakens as
    labels accumulate. Tags seen on only one address are excluded to avoid overfitting. If there are
    no features or a class is missing, the model is just an intercept: the smoothed label log-odds.
    """
    examples = addresses.filter(col("data_split") == "train").select(
        "features", "malicious"
    )
    n_malicious, n_benign = _label_counts(examples)
    feature_names = collect_feature_names(
        _count_by_feature(examples).filter(col("count") > 1), "feature"
    )
    if feature_names and n_malicious and n_benign:
        model = _fit(examples, feature_names, prior_strength / (n_malicious + n_benign))
    else:
        model = LinearModel({}, math.log((n_malicious + 1) / (n_benign + 1)))
    return _weight_table(
        addresses.sparkSession, {**model.weights, INTERCEPT: model.intercept}
    )


def classify(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each address's ``features`` with its ``probability`` of being malicious."""
    passthrough_cols = [name for name in addresses.columns if name != "features"]
    # Sum as decimals so the result does not depend on summation order.
    log_odds = F.sum(col("weight").cast("decimal(18,12)")).cast("double")
    return (
        addresses.withColumn("feature", explode(array_append("features", INTERCEPT)))
        .join(model, "feature")
        .groupBy(*passthrough_cols)
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
    )


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the ``test`` split, or None if either class is missing."""
    test_predictions = predictions.filter(col("data_split") == "test")
    if not all(_label_counts(test_predictions)):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(
        test_predictions.withColumn("label", col("malicious").cast("double"))
    )


def _count_by_feature(examples: DataFrame) -> DataFrame:
    return (
        examples.select(explode("features").alias("feature")).groupBy("feature").count()
    )


def _label_counts(examples: DataFrame) -> tuple[int, int]:
    return tuple(
        examples.agg(count_if("malicious"), count_if(~col("malicious"))).first()
    )


def _fit(
    examples: DataFrame, feature_names: Sequence[str], l2_penalty: float
) -> LinearModel:
    labelled = examples.select(
        "features", col("malicious").cast("double").alias("label")
    )
    # Spark's L2 penalty is regParam / 2 times the squared weights.
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
    )
    fitted = (
        estimator.setMaxIter(500)
        .setTol(1e-7)
        .fit(build_weighted_vectors(labelled, feature_names))
    )
    return LinearModel(
        dict(zip(feature_names, fitted.coefficients.toArray().tolist())),
        fitted.intercept,
    )


def _weight_table(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    schema = pa.schema({"feature": pa.string(), "weight": pa.float64()})
    return spark.createDataFrame(
        pa.table([list(weights), list(weights.values())], schema=schema)
    )
