"""Jobs that train models and write the model or its results, along with evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.functions.days import checked_day
from tagloom.models import logistic
from tagloom.models.clusters import cluster_profiles
from tagloom.models.embeddings import embed_tags, nearest_tags
from tagloom.models.forecast import count_hits, forecast_tags
from tagloom.operators.slices import entity_tag_pairs, on_day, on_real_days
from tagloom.scratch import materialize
from tagloom.sinks.output_table import OutputTable

_log = logging.getLogger(__name__)


def write_learned_scorecard(
    tags: DataFrame, scorecard: DataFrame, verdicts: DataFrame, output: str
) -> DataFrame:
    """Fit a weight for each scorecard tag, using ``verdicts`` as labels, and write the weights."""
    weights = logistic.learn_scorecard(tags, scorecard, verdicts)
    return OutputTable(tags.sparkSession, output).replace(weights)


def train_address_classifier(
    tags: DataFrame, verdicts: DataFrame, output: str
) -> DataFrame:
    """Train on ``verdicts`` and write the ``model``, ``predictions`` and a test set ``report``."""
    spark = tags.sparkSession
    dataset = materialize(
        logistic.with_data_split(logistic.address_features(tags), verdicts)
    )
    model = OutputTable(spark, f"{output}/model").replace(
        logistic.train_classifier(dataset)
    )
    table = OutputTable(spark, f"{output}/predictions")
    predictions = table.replace(logistic.classify(dataset, model))
    _write_report(spark, output, test_auc=logistic.held_out_auc(predictions))
    return predictions


def classify_addresses(tags: DataFrame, model: str, output: str) -> DataFrame:
    """Predict the probability that each valid address is malicious, using a saved model."""
    spark = tags.sparkSession
    weights = OutputTable(spark, model).read()
    predictions = logistic.classify(logistic.address_features(tags), weights)
    return OutputTable(spark, output).replace(predictions)


def cluster_day(
    tags: DataFrame,
    scorecard: DataFrame,
    output: str,
    run_date: str | None = None,
    groups: int = 8,
) -> DataFrame:
    """Cluster one day's addresses by behaviour and write the ``centres`` and ``members`` tables."""
    spark = tags.sparkSession
    clustering = cluster_profiles(on_day(tags, run_date), scorecard, groups)
    OutputTable(spark, f"{output}/centres").replace(clustering.centres)
    return OutputTable(spark, f"{output}/members").replace(clustering.members)


def forecast_new_tags(
    tags: DataFrame, output: str, run_date: str | None = None, places: int = 5
) -> DataFrame:
    """Predict new tags from data before the run date and write the ``forecast`` and a ``report``.

    The report compares hits on or after the run date against a most-popular-tags baseline.
    """
    spark = tags.sparkSession
    dated_tags = on_real_days(tags)
    is_history = col("dt") < checked_day(run_date)
    forecast = forecast_tags(entity_tag_pairs(dated_tags.filter(is_history)), places)
    predictions = OutputTable(spark, f"{output}/forecast").replace(forecast.voted)
    test_pairs = materialize(
        entity_tag_pairs(dated_tags.filter(~is_history)).distinct()
    )
    _write_report(
        spark,
        output,
        model_hits=count_hits(predictions, test_pairs),
        baseline_hits=count_hits(forecast.baseline, test_pairs),
    )
    return predictions


def write_tag_embeddings(
    entity_tags: DataFrame, output: str, dimensions: int = 32
) -> DataFrame:
    """Learn tag embeddings from tag co-occurrence on addresses and write them to a table."""
    embeddings = embed_tags(entity_tag_pairs(entity_tags), dimensions)
    return OutputTable(entity_tags.sparkSession, output).replace(embeddings)


def find_nearest_tags(
    spark: SparkSession, embeddings: str, tag: str, places: int = 10
) -> DataFrame:
    """Return the nearest neighbours of ``tag`` in the stored embeddings."""
    return nearest_tags(OutputTable(spark, embeddings).read(), tag, places)


def _write_report(spark: SparkSession, output: str, **metrics: float | None) -> None:
    _log.info("model quality: %s", metrics)
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    report = spark.range(1, numPartitions=1).select(*columns)
    OutputTable(spark, f"{output}/report", file_format="json").replace(report)
