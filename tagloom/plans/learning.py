"""Machine learning queries over tags and analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs import learning
from tagloom.models.calibration import calibrate
from tagloom.models.embeddings import embed_tags
from tagloom.models.novelty import profile_surprise
from tagloom.operators.scoring import daily_scores
from tagloom.operators.slices import entity_tag_pairs
from tagloom.operators.verdicts import labelled_score_counts, propagate_risk
from tagloom.plans import REPORT_DAY
from tagloom.scratch import scratch_path
from tagloom.sources.tables import InputTables


def learned_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit scorecard tag weights to the verdicts, to validate the manually assigned points."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "learned-scorecard")
    return learning.write_learned_scorecard(
        tables.tags(), tables.scorecard(), tables.verdicts(), output
    )


def malicious_ip_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each IP is malicious, using all its tags as features."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "classifier")
    predictions = learning.train_address_classifier(
        tables.tags(), tables.verdicts(), output
    )
    return predictions.select("ipid", "data_split", "malicious", "probability")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each score to the probability that an IP with that peak score is malicious."""
    tables = InputTables(spark, data_dir)
    scores = daily_scores(tables.tags(), tables.scorecard())
    return calibrate(labelled_score_counts(scores, tables.verdicts()))


def verdict_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Estimate the risk of unlabelled IPs by label propagation over shared tags."""
    tables = InputTables(spark, data_dir)
    return propagate_risk(
        entity_tag_pairs(tables.entity_tags()), tables.verdicts(), steps
    )


def profile_clusters(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Group a day's IPs into eight behavioural clusters based on their scorecard tags."""
    tables = InputTables(spark, data_dir)
    output = output or scratch_path(spark, "clusters")
    return learning.cluster_day(tables.tags(), tables.scorecard(), output, day)


def unusual_profiles(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Score the novelty of each IP's tag combination relative to earlier days."""
    return profile_surprise(InputTables(spark, data_dir).tags(), day)


def new_tag_forecast(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Predict the top five new tags for each IP from the history before ``day``."""
    output = output or scratch_path(spark, "forecast")
    return learning.forecast_new_tags(InputTables(spark, data_dir).tags(), output, day)


def tag_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Learn an embedding for each tag, for similarity search and as input to other models."""
    return embed_tags(
        entity_tag_pairs(InputTables(spark, data_dir).entity_tags()), dimensions
    )
