"""Use analyst verdicts as labels to evaluate scores and estimate risk for unlabelled addresses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
)

from tagloom.algorithms.tag_graph import BlockedGraph
from tagloom.scratch import as_scratch_table, materialize


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null ``malicious`` label for each ``ipid``."""
    valid_verdicts = verdicts.filter(
        col("ipid").isNotNull() & col("malicious").isNotNull()
    )
    latest_label = max_by("malicious", struct("decided_at", "verdict_id"))
    return valid_verdicts.groupBy("ipid").agg(latest_label.alias("malicious"))


def labelled_score_counts(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count ``n_ips`` and ``n_malicious`` per ``score``, using each labelled address's maximum."""
    max_scores = scores.groupBy(col("ip").alias("ipid")).agg(
        F.max("score").alias("score")
    )
    return (
        max_scores.join(latest_labels(verdicts), "ipid")
        .groupBy("score")
        .agg(count("*").alias("n_ips"), count_if("malicious").alias("n_malicious"))
    )


def threshold_quality(score_counts: DataFrame) -> DataFrame:
    """Compute precision and recall for alerting at or above each score in ``labelled_score_counts``.

    The unpartitioned windows run over that histogram, which has one row per integer score and does
    not grow with the number of addresses.
    """
    running_window = Window.orderBy(desc("score"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_pos = F.sum("n_malicious").over(running_window)
    alerts = F.sum("n_ips").over(running_window)
    return score_counts.select(
        col("score").alias("threshold"),
        true_pos.alias("true_pos"),
        (alerts - true_pos).alias("false_pos"),
        (true_pos / alerts).alias("alert_precision"),
        try_divide(true_pos, F.sum("n_malicious").over(total_window)).alias(
            "alert_recall"
        ),
    )


def tag_weight_of_evidence(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each tag's weight of evidence and information value over the labelled addresses.

    ``weight_of_evidence`` is the log ratio of the tag's rates among malicious and benign addresses.
    ``information_value`` also accounts for the tag's absence; from about 0.1 the tag is useful in a
    scorecard. Counts are smoothed by adding 0.5 to keep both metrics finite.
    """
    labelled_pairs = materialize(pairs.distinct().join(latest_labels(verdicts), "ipid"))
    class_filters = {"n_malicious": col("malicious"), "n_benign": ~col("malicious")}
    class_counts = [
        count_if(condition).alias(name) for name, condition in class_filters.items()
    ]
    totals = (
        labelled_pairs.select("ipid", "malicious").distinct().agg(*class_counts).first()
    )
    malicious_rate, benign_rate = (
        (col(name) + 0.5) / (totals[name] + 1) for name in class_filters
    )
    log_odds_ratio = log(malicious_rate / benign_rate) - log(
        (1 - malicious_rate) / (1 - benign_rate)
    )
    return (
        labelled_pairs.groupBy("tagid")
        .agg(*class_counts)
        .withColumn("weight_of_evidence", log(malicious_rate / benign_rate))
        .withColumn(
            "information_value", (malicious_rate - benign_rate) * log_odds_ratio
        )
    )


def propagate_risk(
    pairs: DataFrame, verdicts: DataFrame, steps: int = 10, prior: float = 0.5
) -> DataFrame:
    """Estimate each address's ``risk`` by label propagation over the address-tag graph.

    Labelled addresses are clamped to 1 or 0 and the others start at ``prior``. Each iteration sets
    a tag's risk to the mean over its addresses, then an unlabelled address's risk to the mean over
    its tags. Labelled addresses contribute a constant, so only the others' edges are traversed again.
    """
    full_graph = BlockedGraph.of(pairs)
    is_labelled = col("malicious").isNotNull()
    initial_risk = coalesce(col("malicious").cast("double"), lit(prior))
    addresses = as_scratch_table(
        full_graph.addresses.join(latest_labels(verdicts), "ipid", "left")
    )
    tag_counts = as_scratch_table(
        addresses.select("malicious", explode("tagids").alias("tagid"))
        .groupBy("tagid")
        .agg(
            count("*").alias("n_ips"),
            count_if("malicious").alias("n_malicious"),
            count_if(~is_labelled).alias("n_unjudged"),
        )
    )
    unlabelled_graph = replace(full_graph, addresses=addresses.filter(~is_labelled))
    tag_risk = (col("from_unjudged") + col("n_malicious")) / col("n_ips")
    tag_sums = tag_counts.withColumn("from_unjudged", col("n_unjudged") * prior)
    risk = initial_risk
    for step in range(steps):
        messages = unlabelled_graph.relay(
            tag_sums.withColumn("risk", tag_risk), ["risk"], step
        )
        tag_sums = (
            messages.groupBy("tagid")
            .agg(F.sum("risk").alias("from_unjudged"))
            .join(tag_counts, "tagid")
        )
    if steps > 0:
        propagated_risk = messages.groupBy("address").agg(
            least(F.max("risk"), lit(1.0)).alias("spread")
        )
        addresses = addresses.join(as_scratch_table(propagated_risk), "address", "left")
        risk = coalesce("spread", initial_risk)
    risk_scores = addresses.select(
        "ipid", is_labelled.alias("is_labelled"), risk.alias("risk")
    )
    return risk_scores.dropDuplicates(["ipid"]) if full_graph.has_wide else risk_scores
